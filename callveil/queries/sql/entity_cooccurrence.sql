WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY entity_type) AS files
    FROM (SELECT DISTINCT transcript_key, entity_type FROM pii_detections WHERE entity_type IS NOT NULL)
)
SELECT
    a.entity_type AS type_a,
    b.entity_type AS type_b,
    count(*) AS files_both,
    a.files AS files_a,
    b.files AS files_b,
    count(*) * (SELECT count(DISTINCT transcript_key) FROM held) / (a.files * b.files) AS lift
FROM held AS a JOIN held AS b ON a.transcript_key = b.transcript_key AND a.entity_type < b.entity_type
GROUP BY 1, 2, 4, 5
