SELECT
    transcript_key,
    audio_key,
    detection_pos,
    place::INT AS redaction_pos,
    redactions[place + 1].type AS entity_type,
    redactions[place + 1].category AS category,
    try_cast(regexp_extract(redactions[place + 1].confidence, '^[-+.\deE]+$') AS DOUBLE) AS confidence,
    start_ms,
    end_ms
FROM (SELECT *, unnest(range(greatest(len(redactions), 1))) AS place FROM file_detections)
JOIN file_keys USING (transcript_key)
