-- Counts the distinct milliseconds themselves.
WITH spoken AS (
    SELECT transcript_key, count(DISTINCT ms) AS pii_ms
    FROM (SELECT transcript_key, unnest(range(start_ms, end_ms)) AS ms FROM file_detections WHERE is_timed)
    GROUP BY transcript_key
)
SELECT
    folder,
    (row_number() OVER (PARTITION BY folder ORDER BY pii_ms DESC, transcript_key))::INT AS place,
    transcript_key,
    audio_key,
    pii_ms
FROM spoken JOIN file_keys USING (transcript_key)
QUALIFY place <= 10
