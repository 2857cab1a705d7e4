WITH daily AS (
    SELECT folder, modified_at::DATE AS report_day, count(*) AS analyzed, count(*) FILTER (status = 'PII') AS found
    FROM file_statuses
    WHERE status IN ('PII', 'CLEAN')
    GROUP BY ALL
)
SELECT
    d.folder,
    d.report_day,
    d.analyzed,
    d.found / d.analyzed AS pii_rate,
    sum(w.found) / sum(w.analyzed) AS baseline_rate,
    coalesce(d.analyzed >= 3 AND d.found > 0 AND 2 * d.found * sum(w.analyzed) >= 3 * sum(w.found) * d.analyzed, false)
        AS spike
FROM daily AS d
LEFT JOIN daily AS w ON w.folder = d.folder AND w.report_day BETWEEN d.report_day - 7 AND d.report_day - 1
GROUP BY d.folder, d.report_day, d.analyzed, d.found
