WITH RECURSIVE links AS (
    SELECT DISTINCT a.job_id, b.job_id AS other_id
    FROM spoken_identifiers AS a JOIN spoken_identifiers AS b USING (entity_type, normal)
    WHERE entity_type <> 'PHONE'
), reached(origin, job_id) AS (
    SELECT DISTINCT job_id, job_id FROM spoken_words
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (job_id) WHERE origin < other_id
)
SELECT job_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY job_id
