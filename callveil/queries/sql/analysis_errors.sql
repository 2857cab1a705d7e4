SELECT transcript_key, audio_key, message, status AS reason FROM analyze_transcript_store WHERE contains_pii IS NULL
