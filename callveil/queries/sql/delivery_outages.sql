WITH ordered AS (
    SELECT *, count(*) FILTER (succeeded) OVER in_order AS run, lead(attempted_at) OVER in_order AS next_at
    FROM distinct_attempts
    WINDOW in_order AS (PARTITION BY channel ORDER BY attempted_at, attempt_id)
)
SELECT
    channel,
    first(attempt_id ORDER BY attempted_at, attempt_id) AS first_attempt_id,
    min(attempted_at) AS started_at,
    max(attempted_at) AS ended_at,
    count(*) AS failures,
    count(DISTINCT transcript_key) AS transcripts,
    last(next_at ORDER BY attempted_at, attempt_id) AS recovered_at
FROM ordered
WHERE NOT succeeded
GROUP BY channel, run
HAVING count(*) >= 5
