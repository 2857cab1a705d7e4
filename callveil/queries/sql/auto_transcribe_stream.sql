SELECT
    delivery_id,
    record_pos,
    object_key AS audio_key,
    CASE
        WHEN is_self_written THEN 'SKIPPED_TRANSCRIPTION_S3_EVENT'
        WHEN object_key IN (SELECT r.audio_key FROM recordings AS r) THEN 'STARTED'
        ELSE 'ERROR'
    END AS outcome,
    if(is_self_written, NULL, sha256(to_json({'0': struct_pack(delivery_id, record_pos)})::VARCHAR)[1:32]) AS job_id,
    if(is_self_written, NULL, 's3://audio-bucket/' || object_key) AS media_uri,
    if(is_self_written, NULL, object_key || '.json') AS output_key,
    if(is_self_written, NULL, 'en-US') AS language_code
FROM storage_records
WHERE is_upload
