SELECT
    transcript_key,
    audio_key,
    status,
    CASE status
        WHEN 'PII' THEN 'Analysis complete'
        WHEN 'CLEAN' THEN 'No PII detected in call recording'
        ELSE 'Error analyzing audio recording'
    END AS message,
    CASE status WHEN 'PII' THEN true WHEN 'CLEAN' THEN false END AS contains_pii,
    CASE WHEN contains_pii THEN false END AS redact_original_audio,
    CASE WHEN contains_pii IS NOT NULL THEN 's3://audio-bucket/' || audio_key END AS audio_uri,
    CASE WHEN contains_pii IS NOT NULL THEN 's3://transcriptions-bucket/' || transcript_key END AS transcript_uri,
    CASE WHEN contains_pii THEN text END AS transcript_text,
    detected AS pii_detections
FROM file_statuses
