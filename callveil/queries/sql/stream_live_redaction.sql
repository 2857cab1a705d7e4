SELECT job_id, audio_key, first_pos, last_pos, start_ms, end_ms, entity_types
FROM profile_items
WHERE profile = 'all' AND is_hidden
