SELECT
    audio_key, transcript_key, modified_at, status, len(detected)::INT AS detections,
    (count(*) OVER (PARTITION BY audio_key))::INT AS files
FROM file_statuses
QUALIFY row_number() OVER (
    PARTITION BY audio_key ORDER BY status IN ('PII', 'CLEAN') DESC, modified_at DESC, transcript_key DESC
) = 1
