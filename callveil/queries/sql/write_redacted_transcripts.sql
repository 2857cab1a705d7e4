SELECT
    audio_key,
    'redacted-' || audio_key || '.json' AS transcript_key,
    job_id,
    coalesce(string_agg(content, ' ' ORDER BY item_pos), '') AS transcript_text,
    count(item_pos)::INT AS item_count,
    (count(*) FILTER (content = '[PII]'))::INT AS detections
FROM call_texts LEFT JOIN redact_timed_words USING (job_id, audio_key)
WHERE is_newest
GROUP BY ALL
