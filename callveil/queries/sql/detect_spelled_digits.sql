WITH marked AS (
    SELECT
        *,
        translate(trim(content, ' .,?!'), 'EFGHINORSTUVWXZ', 'efghinorstuvwxz')
            IN ('zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine') AS is_digit,
        count(*) FILTER (NOT is_digit) OVER (PARTITION BY job_id, audio_key ORDER BY pos) AS run
    FROM call_words
)
SELECT
    job_id, audio_key, min(pos) AS first_pos, max(pos) AS last_pos, count(*)::INT AS digits,
    min(start_ms) AS start_ms, max(end_ms) AS end_ms
FROM marked
WHERE is_digit
GROUP BY job_id, audio_key, run
HAVING count(*) >= 3
