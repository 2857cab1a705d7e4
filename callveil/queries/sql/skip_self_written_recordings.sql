WITH written AS (
    SELECT
        decoded_key AS audio_key,
        event_time,
        contains(principal_id, 'redactor-function') AND event_time = max(event_time) OVER (PARTITION BY decoded_key)
            AS is_own_and_last
    FROM read_object_events
    WHERE event_source = 'aws:s3' AND starts_with(event_name, 'ObjectCreated:') AND bucket_name = 'audio-bucket'
)
SELECT
    audio_key,
    count(DISTINCT event_time) AS writes,
    max(event_time) AS last_written_at,
    CASE WHEN writes = 0 THEN 'UNKNOWN' WHEN bool_or(is_own_and_last) THEN 'SELF' ELSE 'EXTERNAL' END AS origin,
    CASE WHEN origin = 'SELF' THEN 'SKIPPED_TRANSCRIPTION_S3_EVENT' END AS skip_reason
FROM recordings LEFT JOIN written USING (audio_key)
GROUP BY audio_key
