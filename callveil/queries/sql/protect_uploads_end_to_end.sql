SELECT * REPLACE (coalesce(outcome, 'NOT_FOUND') AS outcome, coalesce(notified, false) AS notified)
FROM (SELECT DISTINCT object_key AS audio_key FROM storage_records WHERE is_upload AND NOT is_self_written)
LEFT JOIN key_outcomes USING (audio_key)
