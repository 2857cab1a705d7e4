-- Every interval of every distinct mute request; a time that is not valid is null.
SELECT
    request_id,
    audio_key,
    (try_cast(regexp_extract(asked.start_time, '^\d{1,9}(\.\d+)?$') AS DECIMAL(18, 3)) * 1000)::BIGINT AS start_ms,
    (try_cast(regexp_extract(asked.end_time, '^\d{1,9}(\.\d+)?$') AS DECIMAL(18, 3)) * 1000)::BIGINT AS end_ms
FROM (SELECT *, unnest(mute_time_stamps) AS asked FROM (SELECT DISTINCT * FROM mute_requests))
