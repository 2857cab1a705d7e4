SELECT
    date_trunc('hour', modified_at) AS hour_start,
    coalesce(entity_type, 'UNKNOWN') AS entity_type,
    count(*) AS redactions,
    count(DISTINCT transcript_key) AS transcripts,
    coalesce(sum(end_ms - start_ms) FILTER (start_ms <= end_ms), 0)::BIGINT AS total_ms
FROM pii_detections JOIN transcript_files USING (transcript_key)
GROUP BY 1, 2
