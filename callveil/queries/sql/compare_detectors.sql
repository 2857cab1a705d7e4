WITH tags AS (
    SELECT audio_key, true AS of_service, start_ms, end_ms
    FROM file_detections JOIN file_keys USING (transcript_key)
    WHERE is_timed AND transcript_key = 'redacted-' || audio_key || '.json'
    UNION ALL
    SELECT audio_key, false, start_ms, end_ms
    FROM stream_live_redaction JOIN call_texts USING (job_id, audio_key)
    WHERE is_newest AND start_ms <= end_ms
), matched AS (
    SELECT
        *,
        NOT EXISTS (
            FROM tags AS o
            WHERE o.audio_key = t.audio_key AND o.of_service <> t.of_service
                AND o.start_ms < t.end_ms AND t.start_ms < o.end_ms
        ) AS alone
    FROM tags AS t
)
SELECT
    audio_key,
    (count(*) FILTER (of_service))::INT AS service_tags,
    (count(*) FILTER (NOT of_service))::INT AS rule_tags,
    (count(*) FILTER (of_service AND alone))::INT AS service_only,
    (count(*) FILTER (NOT of_service AND alone))::INT AS rule_only
FROM call_texts LEFT JOIN matched USING (audio_key)
WHERE is_newest
    AND 'redacted-' || audio_key || '.json' IN (SELECT transcript_key FROM parsed_files WHERE text IS NOT NULL)
GROUP BY audio_key
