SELECT job_id, audio_key, item_pos, content, start_ms, end_ms, entity_types, word_count
FROM profile_items
WHERE profile = 'all'
