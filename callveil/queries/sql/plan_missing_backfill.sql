WITH pending AS (
    SELECT
        audio_key,
        size_bytes,
        regexp_extract(audio_key, '^([^/]*)/', 1) AS folder,
        row_number() OVER (PARTITION BY folder ORDER BY modified_at, audio_key) - 1 AS place
    FROM recordings
    WHERE ends_with(audio_key, '.wav') AND NOT ends_with(audio_key, '-redacted.wav') AND size_bytes > 0
        AND audio_key NOT IN (SELECT audio_key FROM file_keys WHERE ends_with(transcript_key, '.json'))
)
SELECT
    folder,
    (place // 25)::INT AS batch_no,
    list(audio_key ORDER BY place) AS object_keys,
    sum(size_bytes)::BIGINT AS total_bytes
FROM pending
GROUP BY ALL
