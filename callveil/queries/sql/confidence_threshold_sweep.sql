WITH best AS (
    SELECT transcript_key, detection_pos, start_ms, end_ms, max(confidence) AS confidence
    FROM pii_detections
    GROUP BY ALL
), per_file AS (
    SELECT
        threshold_percent,
        count(detection_pos) AS found,
        count(*) FILTER (confidence < threshold_percent / 100) AS lost,
        sum(end_ms - start_ms) FILTER (confidence < threshold_percent / 100 AND start_ms <= end_ms) AS lost_ms
    FROM (SELECT unnest([50, 60, 70, 80, 90, 95, 99]) AS threshold_percent) LEFT JOIN best ON true
    GROUP BY threshold_percent, transcript_key
)
SELECT
    threshold_percent,
    sum(found - lost)::BIGINT AS kept,
    sum(lost)::BIGINT AS dropped,
    coalesce(sum(lost_ms), 0)::BIGINT AS dropped_ms,
    count(*) FILTER (lost > 0) AS files_affected,
    count(*) FILTER (lost > 0 AND lost = found) AS files_missed
FROM per_file
GROUP BY threshold_percent
