SELECT
    audio_key,
    CASE
        WHEN size_bytes IS NULL THEN 'ORPHAN_TRANSCRIPT'
        WHEN status IS NULL THEN 'UNTRANSCRIBED'
        WHEN status NOT IN ('PII', 'CLEAN') THEN 'ANALYSIS_ERROR'
        WHEN status = 'CLEAN' THEN 'CLEAN'
        WHEN copy_key IN (SELECT audio_key FROM recordings) THEN 'MUTED'
        ELSE 'UNMUTED'
    END AS state,
    copy_key IN (SELECT audio_key FROM recordings) AS has_copy
FROM copy_keys
LEFT JOIN recordings USING (audio_key)
LEFT JOIN (FROM file_statuses WHERE transcript_key = 'redacted-' || audio_key || '.json') USING (audio_key)
WHERE ends_with(audio_key, '.wav') AND NOT ends_with(audio_key, '-redacted.wav')
    AND (size_bytes IS NOT NULL OR status IS NOT NULL)
