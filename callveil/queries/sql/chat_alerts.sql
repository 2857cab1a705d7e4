SELECT
    transcript_key,
    audio_key,
    sha256('{"0":"chat","1":' || subject || '}')[1:32] AS notification_id,
    concat_ws(
        repeat(chr(10), 2),
        'PII detected in Call Recording:',
        'Key: *' || audio_key || '*.',
        'Bucket: *transcriptions-bucket*'
    ) AS alert_text,
    to_json({'text': alert_text})::VARCHAR AS body
FROM notification_subjects
