SELECT
    q.audio_key,
    q.requests,
    regexp_replace(q.audio_key, '(?s)^(.*/)?(\.*[^./][^/]*?|\.*)(\.[^./]*)?$', '\1\2-redacted\3')
        IN (SELECT audio_key FROM recordings) AS has_copy,
    octet_length(r.content) AS file_bytes,
    sha256(r.content) AS sha256,
    q.status,
    q.detections,
    c.job_id,
    c.word_count
FROM (SELECT audio_key, status, detections, count(*) AS requests FROM analyze_on_demand GROUP BY ALL) AS q
LEFT JOIN recordings AS r ON r.audio_key = q.audio_key
LEFT JOIN assemble_transcripts AS c ON c.audio_key = q.audio_key AND c.is_newest
