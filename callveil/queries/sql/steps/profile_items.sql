-- The items of every call under each profile. A word continues an item if a span reaches it from before.
WITH touched AS (
    SELECT
        w.job_id, w.audio_key, w.profile, w.pos, w.content, w.start_ms, w.end_ms,
        coalesce(list(s.entity_type) FILTER (s.entity_type IS NOT NULL), []) AS found,
        coalesce(bool_or(s.span_start < w.char_start - 1), false) AS continues
    FROM (SELECT *, unnest(['payment', 'identity', 'all']) AS profile FROM call_words) AS w
    LEFT JOIN (
        SELECT
            *,
            unnest(['all', if(entity_type IN ('ADDRESS', 'EMAIL', 'NAME', 'PHONE', 'SSN'), 'identity', 'payment')])
                AS profile
        FROM call_spans
    ) AS s
        ON s.job_id = w.job_id AND s.audio_key = w.audio_key AND s.profile = w.profile
        AND s.span_start < w.char_end AND w.char_start < s.span_end
    GROUP BY ALL
), numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY job_id, audio_key, profile ORDER BY pos) - 1 AS place
    FROM touched
)
SELECT
    job_id,
    audio_key,
    profile,
    place::INT AS item_pos,
    bool_or(len(found) > 0) AS is_hidden,
    if(bool_or(len(found) > 0), '[PII]', min(content)) AS content,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms,
    list_sort(list_distinct(flatten(list(found)))) AS entity_types,
    count(*)::INT AS word_count,
    min(pos) AS first_pos,
    max(pos) AS last_pos
FROM numbered
GROUP BY job_id, audio_key, profile, place
