WITH exposed AS (
    SELECT r.audio_key, r.content
    FROM recordings AS r JOIN parsed_files AS f ON f.transcript_key = 'redacted-' || r.audio_key || '.json'
    WHERE octet_length(r.content) > 0 AND NOT contains(r.audio_key, '-redacted') AND contains(f.text, '[PII]')
)
SELECT
    r.audio_key,
    min(e.audio_key) AS source_key,
    count(*) AS sources,
    contains(r.audio_key, '-redacted') AS poses_as_muted
FROM recordings AS r JOIN exposed AS e USING (content)
WHERE r.audio_key NOT IN (SELECT audio_key FROM exposed)
GROUP BY r.audio_key
