WITH sent AS (
    SELECT
        channel,
        min(attempted_at) AS first_at,
        count(*) AS tries,
        count(*) FILTER (succeeded) AS successes,
        first(succeeded ORDER BY attempted_at, attempt_id) AS at_once,
        (epoch_us(min(attempted_at) FILTER (succeeded)) - epoch_us(first_at)) / 1e6 AS waited
    FROM distinct_attempts
    GROUP BY transcript_key, channel
)
SELECT
    channel,
    first_at::DATE AS first_day,
    count(*) AS notifications,
    sum(tries)::BIGINT AS attempts,
    count(*) FILTER (successes > 0) AS delivered,
    count(*) FILTER (at_once) AS first_try,
    sum(greatest(successes - 1, 0))::BIGINT AS duplicates,
    avg(waited) AS mean_wait_seconds,
    max(waited) AS max_wait_seconds
FROM sent
GROUP BY ALL
