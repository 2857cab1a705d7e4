SELECT
    transcript_key,
    audio_key,
    regexp_replace(regexp_replace(transcript_key, 'redacted-', ''), '\.json', '') AS legacy_audio_key,
    audio_key <> legacy_audio_key AS differs,
    copy_key,
    transcript_key = 'redacted-' || audio_key || '.json' AS found_on_demand
FROM file_keys JOIN copy_keys USING (audio_key)
