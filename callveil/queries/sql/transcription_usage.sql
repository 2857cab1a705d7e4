WITH asked AS (
    SELECT object_key AS audio_key, received_at, 'auto' AS origin, delivery_id AS id, record_pos AS place
    FROM storage_records
    WHERE is_upload AND NOT is_self_written
    UNION ALL
    SELECT audio_key, received_at, 'backfill', request_id, key_pos FROM requested_keys
), started AS (
    SELECT
        received_at::DATE AS usage_day,
        origin,
        coalesce(duration_ms, 0) AS job_ms,
        row_number() OVER (PARTITION BY audio_key ORDER BY received_at, origin, id, place) > 1 AS is_repeat
    FROM asked JOIN recordings USING (audio_key) LEFT JOIN playable_recordings USING (audio_key)
)
SELECT
    usage_day,
    origin,
    count(*) AS jobs,
    sum(job_ms)::BIGINT AS audio_ms,
    count(*) FILTER (is_repeat) AS repeat_jobs,
    sum(if(is_repeat, job_ms, 0))::BIGINT AS repeat_ms
FROM started
GROUP BY ALL
