WITH uploads AS (
    SELECT object_key AS audio_key, 'redacted-' || object_key || '.json' AS transcript_key, min(received_at) AS first_at
    FROM storage_records
    WHERE is_upload AND NOT is_self_written
    GROUP BY object_key
), staged AS (
    SELECT
        first_at::DATE AS upload_day,
        CASE
            WHEN u.audio_key NOT IN (SELECT audio_key FROM recordings) THEN 0
            WHEN status IS NULL THEN 1
            WHEN status NOT IN ('PII', 'CLEAN') THEN 2
            WHEN status = 'CLEAN' THEN 3
            WHEN copy_key NOT IN (SELECT audio_key FROM recordings) THEN 4
            WHEN transcript_key NOT IN (SELECT transcript_key FROM distinct_attempts WHERE succeeded) THEN 5
            ELSE 6
        END AS stage
    FROM uploads AS u LEFT JOIN copy_keys USING (audio_key) LEFT JOIN file_statuses USING (transcript_key)
)
SELECT
    upload_day,
    count(*) AS uploaded,
    count(*) FILTER (stage >= 1) AS stored,
    count(*) FILTER (stage >= 2) AS transcribed,
    count(*) FILTER (stage >= 3) AS analyzed,
    count(*) FILTER (stage >= 4) AS with_pii,
    count(*) FILTER (stage >= 5) AS muted,
    count(*) FILTER (stage >= 6) AS notified
FROM staged
GROUP BY upload_day
