SELECT
    delivery_id,
    record_pos,
    channel,
    transcript_key,
    sha256(
        printf('{"0":"%s","1":%s,"delivery_id":%d,"record_pos":%d}}', channel, subject[:-2], delivery_id, record_pos)
    )[1:32] AS notification_id,
    if(channel = 'webhook' AND length(text) > 500, 'FAILED', 'SENT') AS outcome,
    CASE WHEN outcome = 'SENT' THEN sha256(if(channel = 'webhook', report, c.body)) END AS body_sha256
FROM (
    SELECT delivery_id, record_pos, object_key AS transcript_key, unnest(['webhook', 'chat']) AS channel
    FROM storage_records
    WHERE is_arrival
)
JOIN notification_subjects USING (transcript_key)
JOIN file_statuses USING (transcript_key)
JOIN chat_alerts AS c USING (transcript_key)
