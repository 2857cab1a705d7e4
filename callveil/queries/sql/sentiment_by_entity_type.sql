SELECT
    coalesce(entity_type, 'NONE') AS entity_type,
    count(*) AS transcripts,
    count(*) FILTER (sentiment = 'POSITIVE') AS positive,
    count(*) FILTER (sentiment = 'NEGATIVE') AS negative,
    count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
    count(*) FILTER (sentiment = 'MIXED') AS mixed,
    avg(score_positive) AS mean_positive,
    avg(score_negative) AS mean_negative
FROM score_sentiment
LEFT JOIN (SELECT DISTINCT transcript_key, entity_type FROM pii_detections WHERE entity_type IS NOT NULL)
    USING (transcript_key)
GROUP BY 1
