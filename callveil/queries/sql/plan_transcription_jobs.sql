SELECT
    request_id,
    key_pos,
    sha256(to_json({'0': {'request_id': request_id, 'key_pos': key_pos}})::VARCHAR)[1:32] AS job_id,
    audio_key,
    's3://audio-bucket/' || audio_key AS media_uri,
    'wav' AS media_format,
    coalesce(nullif(language_code, ''), 'en-US') AS language_code,
    'transcriptions-bucket' AS output_bucket,
    audio_key || '.json' AS output_key,
    'PII' AS redaction_type,
    'redacted' AS redaction_output,
    (SELECT list(entity_type ORDER BY entity_type) FROM pii_rules) AS entity_types
FROM requested_keys
