-- The muted-copy key of every key in use.
SELECT
    audio_key,
    regexp_extract(audio_key, '(?:^|/)\.*[^./][^/]*(\.[^./]*)$', 1) AS ending,
    left(audio_key, length(audio_key) - length(ending)) || '-redacted' || ending AS copy_key
FROM (
    SELECT audio_key FROM recordings UNION SELECT audio_key FROM mute_requests UNION SELECT audio_key FROM file_keys
)
