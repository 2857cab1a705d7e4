SELECT transcript_key, sha256('{"0":"webhook","1":' || subject || '}')[1:32] AS notification_id, report AS body
FROM notification_subjects
