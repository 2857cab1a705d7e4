-- Every transcript file with its text and items; both are null unless the body is a JSON object.
SELECT
    transcript_key,
    audio_key,
    folder,
    modified_at,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc,
    doc ->> '$.results.transcripts[0].transcript' AS text,
    CASE WHEN json_type(doc, '$.results.items') = 'ARRAY' THEN json_extract(doc, '$.results.items[*]') END AS items
FROM transcript_files JOIN file_keys USING (transcript_key)
