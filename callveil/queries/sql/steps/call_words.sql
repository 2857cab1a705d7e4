-- The words of every call, with their offsets in its text.
SELECT
    *,
    sum(length(content) + 1) OVER (PARTITION BY job_id, audio_key ORDER BY pos) - 1 AS char_end,
    char_end - length(content) AS char_start
FROM (SELECT DISTINCT * FROM spoken_words WHERE content <> '')
