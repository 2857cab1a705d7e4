-- Every call with its text, and whether it is the newest of its key.
SELECT
    job_id,
    audio_key,
    coalesce(string_agg(content, ' ' ORDER BY pos) FILTER (content <> ''), '') AS text,
    greatest(max(pos)::BIGINT + 1, 0) - count(*) FILTER (pos >= 0) AS missing_positions,
    row_number() OVER (PARTITION BY audio_key ORDER BY max(emitted_at) DESC, job_id DESC) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM spoken_words)
GROUP BY job_id, audio_key
