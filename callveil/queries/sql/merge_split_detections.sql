WITH tag_items AS (
    SELECT
        *,
        coalesce(tags[1] ->> '$.redactions[0].type', 'UNKNOWN') AS entity_type,
        item_pos - row_number() OVER (PARTITION BY transcript_key, entity_type ORDER BY item_pos) AS run
    FROM file_items
    WHERE is_pii
)
SELECT
    transcript_key, min(item_pos) AS first_item_pos, entity_type, count(*)::INT AS item_count,
    min(start_ms) AS start_ms, max(end_ms) AS end_ms
FROM tag_items
GROUP BY transcript_key, entity_type, run
