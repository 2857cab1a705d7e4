SELECT DISTINCT bucket_name, object_key, event_name, event_time
FROM storage_records
WHERE event_source = 'aws:s3'
    AND bucket_name IS NOT NULL AND object_key IS NOT NULL AND event_name IS NOT NULL AND event_time IS NOT NULL
