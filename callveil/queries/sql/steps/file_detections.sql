-- Every alternative that is exactly the tag.
SELECT
    transcript_key,
    (row_number() OVER (PARTITION BY transcript_key ORDER BY item_pos, tag_pos) - 1)::INT AS detection_pos,
    start_time,
    end_time,
    start_ms,
    end_ms,
    coalesce(start_ms <= end_ms, false) AS is_timed,
    from_json(tag -> 'redactions', '[{"confidence": "VARCHAR", "type": "VARCHAR", "category": "VARCHAR"}]')
        AS redactions
FROM (SELECT *, generate_subscripts(tags, 1) AS tag_pos, unnest(tags) AS tag FROM file_items)
