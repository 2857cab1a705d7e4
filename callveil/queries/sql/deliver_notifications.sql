SELECT
    transcript_key,
    channel,
    count(attempt_id) AS earlier_attempts,
    CASE
        WHEN bool_or(succeeded) THEN 'ALREADY_SENT'
        WHEN channel = 'webhook' AND length(text) > 500 THEN 'FAILED'
        ELSE 'SENT'
    END AS outcome
FROM (SELECT transcript_key, text, unnest(['webhook', 'chat']) AS channel FROM file_statuses WHERE status = 'PII')
LEFT JOIN distinct_attempts USING (transcript_key, channel)
GROUP BY transcript_key, channel, text
