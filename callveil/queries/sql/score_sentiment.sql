WITH tokens AS (
    SELECT transcript_key, lower(unnest(regexp_extract_all(text, '\pL+') || [''])) AS term
    FROM parsed_files
    WHERE text IS NOT NULL
), hits AS (
    SELECT transcript_key, count(*) FILTER (polarity > 0) AS p, count(*) FILTER (polarity < 0) AS n, least(p, n) AS m
    FROM tokens LEFT JOIN sentiment_lexicon USING (term)
    GROUP BY transcript_key
)
SELECT
    transcript_key,
    p::INT AS positive_hits,
    n::INT AS negative_hits,
    CASE greatest(2 * m, n - m, p - m, 1)
        WHEN 2 * m THEN 'MIXED' WHEN n - m THEN 'NEGATIVE' WHEN p - m THEN 'POSITIVE' ELSE 'NEUTRAL'
    END AS sentiment,
    2 * m / (p + n + 1) AS score_mixed,
    (n - m) / (p + n + 1) AS score_negative,
    1 / (p + n + 1) AS score_neutral,
    (p - m) / (p + n + 1) AS score_positive
FROM hits
