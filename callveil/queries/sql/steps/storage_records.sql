-- Every record of every distinct delivery.
WITH bodies AS (
    SELECT DISTINCT delivery_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM object_events
), lists AS (
    SELECT delivery_id, received_at, json_extract(body, '$.Records[*]') AS entries FROM bodies
), entries AS (
    SELECT delivery_id, received_at, generate_subscripts(entries, 1) - 1 AS record_pos, unnest(entries) AS entry
    FROM lists
)
SELECT
    delivery_id,
    record_pos::INT AS record_pos,
    received_at,
    try_cast(
        regexp_extract(entry ->> 'eventTime', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|\+00:00)$', 1) AS TIMESTAMP
    ) AS event_time,
    entry ->> 'eventSource' AS event_source,
    entry ->> 'eventName' AS event_name,
    entry ->> '$.userIdentity.principalId' AS principal_id,
    entry ->> '$.s3.bucket.name' AS bucket_name,
    entry ->> '$.s3.object.key' AS object_key,
    try_cast(entry ->> '$.s3.object.size' AS BIGINT) AS size_bytes,
    event_source = 'aws:s3' AND starts_with(event_name, 'ObjectCreated:') AS is_creation,
    is_creation AND bucket_name = 'audio-bucket' AND ends_with(object_key, '.wav') AS is_upload,
    is_creation AND bucket_name = 'transcriptions-bucket' AND ends_with(object_key, '.json') AS is_arrival,
    coalesce(contains(principal_id, 'redactor-function'), false) AS is_self_written
FROM entries
