SELECT
    job_id,
    audio_key,
    profile,
    coalesce(string_agg(content, ' ' ORDER BY item_pos), '') AS redacted_text,
    (count(*) FILTER (is_hidden))::INT AS tags,
    coalesce(sum(word_count) FILTER (is_hidden), 0)::INT AS hidden_words,
    coalesce(sum(end_ms - start_ms) FILTER (is_hidden AND start_ms <= end_ms), 0)::BIGINT AS hidden_ms
FROM (SELECT job_id, audio_key, unnest(['payment', 'identity', 'all']) AS profile FROM call_texts)
LEFT JOIN profile_items USING (job_id, audio_key, profile)
GROUP BY ALL
