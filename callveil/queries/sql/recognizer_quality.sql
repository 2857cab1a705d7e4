SELECT
    audio_key,
    count(DISTINCT job_id) AS jobs,
    count(*) FILTER (content <> '') AS word_count,
    count(*) - word_count AS blank_rows,
    count(*) FILTER (content <> '' AND (start_ms <= end_ms) IS NOT TRUE) AS untimed,
    count(*) FILTER (content <> '' AND confidence < 0.5) AS unsure,
    median(confidence) FILTER (content <> '' AND NOT isnan(confidence)) AS median_confidence
FROM (SELECT DISTINCT * FROM spoken_words)
GROUP BY audio_key
