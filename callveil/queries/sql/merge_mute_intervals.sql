-- A stretch starts where no interval that started earlier still runs.
WITH wanted AS (
    SELECT i.* FROM request_intervals AS i JOIN validate_mute_requests USING (request_id) WHERE error_code IS NULL
), starts AS (
    SELECT DISTINCT audio_key, start_ms, dense_rank() OVER (PARTITION BY audio_key ORDER BY start_ms) - 1 AS place
    FROM wanted AS w
    WHERE NOT EXISTS (
        FROM wanted AS e WHERE e.audio_key = w.audio_key AND e.start_ms < w.start_ms AND e.end_ms >= w.start_ms
    )
)
SELECT
    s.audio_key, s.place::INT AS stretch_pos, s.start_ms, max(w.end_ms) AS end_ms,
    count(DISTINCT w.request_id) AS requests
FROM wanted AS w ASOF JOIN starts AS s ON w.audio_key = s.audio_key AND w.start_ms >= s.start_ms
GROUP BY ALL
