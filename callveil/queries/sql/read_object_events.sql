-- DuckDB refuses bytes that are not UTF-8, so the two that can never occur in it are replaced beforehand.
SELECT
    delivery_id, record_pos, received_at, event_time, event_source, event_name, principal_id, bucket_name, object_key,
    CASE
        WHEN regexp_full_match(object_key, '([^%]|%[[:xdigit:]]{2})*')
        THEN url_decode(regexp_replace(replace(object_key, '+', ' '), '(?i)%F[EF]', '%EF%BF%BD', 'g'))
    END AS decoded_key,
    size_bytes
FROM storage_records
