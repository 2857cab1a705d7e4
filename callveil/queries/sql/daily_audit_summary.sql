SELECT
    stage,
    logged_at::DATE AS day,
    event,
    count(*) AS entries,
    count(DISTINCT audio_key) AS recordings,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at
FROM audit_log
GROUP BY ALL
