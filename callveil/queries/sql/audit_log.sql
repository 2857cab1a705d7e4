SELECT
    'intake' AS stage, delivery_id AS source_id, record_pos AS pos,
    audio_key, outcome AS event, received_at AS logged_at
FROM auto_transcribe_stream JOIN storage_records USING (delivery_id, record_pos)
UNION ALL
SELECT 'backfill', request_id, key_pos, audio_key, if(is_stored, 'STARTED', 'ERROR'), received_at
FROM requested_keys
UNION ALL
SELECT 'analysis', request_id, 0, audio_key, status, received_at
FROM analyze_on_demand JOIN analyze_requests USING (request_id, audio_key)
WHERE status NOT IN ('PII', 'CLEAN')
UNION ALL
SELECT DISTINCT 'mute', request_id, 0, audio_key, error_code, received_at
FROM validate_mute_requests JOIN mute_requests USING (request_id)
WHERE error_code IS NOT NULL
