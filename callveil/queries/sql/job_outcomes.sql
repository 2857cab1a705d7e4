SELECT request_id, key_pos, audio_key, if(is_stored, 'STARTED', 'ERROR') AS outcome FROM requested_keys
