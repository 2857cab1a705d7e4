SELECT
    transcript_key,
    item_pos,
    item ->> 'type' AS item_type,
    start_ms,
    end_ms,
    coalesce(len(alternatives), 0)::INT AS alternatives,
    content,
    try_cast(regexp_extract(item ->> '$.alternatives[0].confidence', '^[-+.\deE]+$') AS DOUBLE) AS confidence,
    is_pii
FROM file_items
