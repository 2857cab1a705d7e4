SELECT
    delivery_id,
    record_pos,
    object_key,
    CASE
        WHEN event_source IS DISTINCT FROM 'aws:s3' THEN 'rejected'
        WHEN is_upload THEN 'transcribe'
        WHEN is_arrival THEN 'analyze'
        ELSE 'ignored'
    END AS route
FROM storage_records
