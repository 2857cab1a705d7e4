SELECT
    entity_type,
    sha256('demo:' || normal) AS value_hash,
    count(*) AS mentions,
    count(DISTINCT job_id) AS jobs,
    count(DISTINCT audio_key) AS audio_keys
FROM spoken_identifiers
GROUP BY ALL
