SELECT
    u.object_key AS audio_key,
    u.event_time AS uploaded_at,
    min(a.event_time) AS transcribed_at,
    (epoch_us(transcribed_at) - epoch_us(uploaded_at)) // 1000 AS latency_ms
FROM storage_records AS u
LEFT JOIN storage_records AS a
    ON a.is_arrival AND a.object_key = 'redacted-' || u.object_key || '.json' AND a.event_time >= u.event_time
WHERE u.is_upload AND NOT u.is_self_written AND u.event_time IS NOT NULL
GROUP BY 1, 2
