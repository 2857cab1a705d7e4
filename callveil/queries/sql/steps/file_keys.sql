-- The recording and folder that each transcript file belongs to.
SELECT
    transcript_key,
    regexp_replace(transcript_key, '\.json$', '') AS bare_key,
    CASE
        WHEN starts_with(bare_key, 'redacted-') THEN bare_key[10:]
        ELSE regexp_replace(bare_key, '/redacted-([^/]*)$', '/\1')
    END AS audio_key,
    regexp_extract(audio_key, '^([^/]*)/', 1) AS folder
FROM transcript_files
