SELECT
    bucket_name,
    object_key,
    is_creation AS present,
    event_time AS last_event_time,
    CASE WHEN is_creation THEN r.size_bytes END AS size_bytes,
    count(DISTINCT event_time) FILTER (is_creation) OVER (PARTITION BY bucket_name, object_key) AS versions
FROM storage_records AS r
WHERE event_source = 'aws:s3' AND regexp_matches(event_name, '^Object(Created|Removed):')
    AND bucket_name IS NOT NULL AND object_key IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY event_time DESC, is_creation, r.size_bytes DESC NULLS LAST
) = 1
