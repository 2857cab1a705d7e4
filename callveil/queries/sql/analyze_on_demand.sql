SELECT
    q.request_id,
    q.audio_key,
    coalesce(r.status, 'NOT_FOUND') AS status,
    coalesce(r.message, 'Error analyzing audio recording') AS message,
    r.contains_pii,
    CASE WHEN r.contains_pii IS NOT NULL THEN 's3://audio-bucket/' || q.audio_key END AS audio_uri,
    CASE WHEN r.contains_pii IS NOT NULL THEN 's3://transcriptions-bucket/' || q.audio_key END AS transcript_uri,
    r.transcript_text,
    len(r.pii_detections)::INT AS detections,
    s.sentiment, s.score_mixed, s.score_negative, s.score_neutral, s.score_positive
FROM analyze_requests AS q
LEFT JOIN analyze_transcript_store AS r ON r.transcript_key = 'redacted-' || q.audio_key || '.json'
LEFT JOIN score_sentiment AS s ON s.transcript_key = CASE WHEN r.contains_pii THEN r.transcript_key END
