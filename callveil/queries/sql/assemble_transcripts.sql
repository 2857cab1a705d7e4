SELECT
    job_id,
    audio_key,
    text AS transcript_text,
    count(pos)::INT AS word_count,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms,
    missing_positions,
    is_newest
FROM call_texts LEFT JOIN call_words USING (job_id, audio_key)
GROUP BY ALL
