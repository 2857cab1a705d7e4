SELECT
    coalesce(entity_type, 'UNKNOWN') AS entity_type,
    count(*) AS redactions,
    count(DISTINCT transcript_key) AS transcripts,
    coalesce(sum(end_ms - start_ms) FILTER (start_ms <= end_ms), 0)::BIGINT AS total_ms,
    avg(confidence) AS mean_confidence,
    min(confidence) AS min_confidence,
    count(*) FILTER (confidence < 0.8) AS low_confidence
FROM pii_detections
GROUP BY 1
