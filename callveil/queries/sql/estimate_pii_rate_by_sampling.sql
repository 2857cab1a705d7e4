SELECT
    folder,
    count(*) AS files,
    count(*) FILTER (chosen) AS sampled,
    count(*) FILTER (chosen AND contains(text, '[PII]')) / nullif(sampled, 0) AS estimated_pii_rate
FROM (SELECT *, ('0x' || md5('42:' || transcript_key)[1:8])::BIGINT < 0.3 * 4294967296 AS chosen FROM parsed_files)
WHERE ends_with(transcript_key, '.json')
GROUP BY folder
