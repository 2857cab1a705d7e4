-- Every item of every transcript, with its raw and its valid times.
SELECT
    transcript_key,
    item_pos::INT AS item_pos,
    item,
    item ->> 'start_time' AS start_time,
    item ->> 'end_time' AS end_time,
    (try_cast(regexp_extract(start_time, '^\d{1,9}(\.\d+)?$') AS DECIMAL(18, 3)) * 1000)::BIGINT AS start_ms,
    (try_cast(regexp_extract(end_time, '^\d{1,9}(\.\d+)?$') AS DECIMAL(18, 3)) * 1000)::BIGINT AS end_ms,
    json_extract(item, '$.alternatives[*]') AS alternatives,
    list_filter(alternatives, lambda alternative: (alternative ->> 'content') = '[PII]') AS tags,
    coalesce(len(tags) > 0, false) AS is_pii,
    item ->> '$.alternatives[0].content' AS content
FROM (SELECT transcript_key, generate_subscripts(items, 1) - 1 AS item_pos, unnest(items) AS item FROM parsed_files)
