SELECT
    CASE grouping(folder, report_day) WHEN 0 THEN 'folder_day' WHEN 1 THEN 'folder' ELSE 'total' END AS grain,
    folder,
    report_day,
    count(*) AS transcripts,
    count(*) FILTER (status = 'PII') AS with_pii,
    count(*) FILTER (status = 'CLEAN') AS clean,
    transcripts - with_pii - clean AS errors,
    coalesce(sum(len(detected)), 0)::BIGINT AS detections,
    with_pii / nullif(with_pii + clean, 0) AS pii_rate
FROM (SELECT *, modified_at::DATE AS report_day FROM file_statuses)
GROUP BY ROLLUP (folder, report_day)
