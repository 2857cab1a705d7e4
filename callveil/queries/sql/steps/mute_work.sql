-- Everything that some job mutes: a request, all requests of a key, a stored transcript, a repair or a newest call.
SELECT 'request' AS kind, request_id::VARCHAR AS id, audio_key, list([start_ms, end_ms]) AS intervals
FROM request_intervals
GROUP BY ALL
UNION ALL
SELECT 'key', audio_key, audio_key, list([start_ms, end_ms])
FROM request_intervals JOIN validate_mute_requests USING (request_id)
WHERE error_code IS NULL
GROUP BY audio_key
UNION ALL
SELECT 'transcript', transcript_key, audio_key, list([start_ms, end_ms]) FILTER (detection_pos IS NOT NULL)
FROM file_statuses LEFT JOIN file_detections USING (transcript_key)
WHERE status = 'PII'
GROUP BY transcript_key, audio_key
UNION ALL
SELECT 'repair', transcript_key, audio_key, list([start_ms, end_ms]) FILTER (is_timed)
FROM file_keys JOIN copy_keys USING (audio_key) LEFT JOIN file_detections USING (transcript_key)
WHERE copy_key IN (SELECT audio_key FROM recordings)
GROUP BY transcript_key, audio_key
UNION ALL
SELECT 'call', audio_key, audio_key, list([start_ms, end_ms]) FILTER (content = '[PII]')
FROM redact_timed_words JOIN call_texts USING (job_id, audio_key)
WHERE is_newest AND contains(content, '[PII]')
GROUP BY audio_key
