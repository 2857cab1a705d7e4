WITH coded AS (
    SELECT DISTINCT
        request_id,
        CASE
            WHEN coalesce(audio_key, '') = '' THEN 'NO_KEY'
            WHEN coalesce(len(mute_time_stamps), 0) = 0 THEN 'NO_INTERVALS'
            WHEN regexp_matches(audio_key, '^/|(^|/)\.\.(/|$)') THEN 'BAD_KEY'
            WHEN request_id IN (SELECT request_id FROM request_intervals WHERE (start_ms <= end_ms) IS NOT TRUE)
                THEN 'BAD_INTERVAL'
        END AS error_code
    FROM mute_requests
)
SELECT
    request_id,
    error_code,
    if(error_code IS NULL, 200, 400) AS http_status,
    CASE error_code
        WHEN 'NO_KEY' THEN 's3ObjectKey is required'
        WHEN 'NO_INTERVALS' THEN 'muteTimeStamps is required'
    END AS message
FROM coded
