WITH jobs AS (
    SELECT request_id, key_pos, is_stored, concat('s3://audio-bucket/', audio_key) AS uri FROM requested_keys
)
SELECT
    request_id,
    if(object_keys IS NULL, 'NO_KEY_LIST', 'OK') AS status,
    coalesce(nullif(language_code, ''), 'en-US') AS language_code,
    coalesce(list(uri ORDER BY key_pos) FILTER (is_stored), []) AS started_uris,
    coalesce(list(uri ORDER BY key_pos) FILTER (NOT is_stored), []) AS failed_uris
FROM transcribe_requests LEFT JOIN jobs USING (request_id)
GROUP BY 1, 2, 3
