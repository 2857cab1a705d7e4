WITH covered AS (
    SELECT audio_key, count(*) AS pieces, sum(end_ms - start_ms) AS total FROM merge_mute_intervals GROUP BY audio_key
)
SELECT
    audio_key,
    count(DISTINCT request_id) FILTER (error_code IS NULL) AS accepted,
    count(DISTINCT request_id) FILTER (error_code IS NOT NULL) AS rejected,
    coalesce(max(pieces), 0)::INT AS stretches,
    coalesce(max(total), 0)::BIGINT AS covered_ms,
    max(received_at) AS last_received_at
FROM mute_requests JOIN validate_mute_requests USING (request_id) LEFT JOIN covered USING (audio_key)
WHERE audio_key <> ''
GROUP BY audio_key
