WITH paused AS (
    SELECT
        *,
        event_time >= lag(event_time) OVER (PARTITION BY audio_key ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT object_key AS audio_key, event_time FROM storage_records WHERE is_upload)
    WHERE event_time IS NOT NULL
)
SELECT audio_key, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS writes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY audio_key ORDER BY event_time) AS burst FROM paused)
GROUP BY audio_key, burst
HAVING count(*) >= 2
