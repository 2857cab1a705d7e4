-- The status of every file with the transcript suffix, and its detections if it holds personal data.
WITH broken AS (
    SELECT DISTINCT transcript_key, true AS has_holes
    FROM file_items
    WHERE json_type(item, '$.alternatives') IS DISTINCT FROM 'ARRAY'
        OR len(list_filter(alternatives, lambda entry: json_type(entry) IS DISTINCT FROM 'OBJECT')) > 0
), found AS (
    SELECT
        transcript_key,
        list(
            {'type': '[PII]', 'start_time': start_time, 'end_time': end_time, 'redactions': redactions}
            ORDER BY detection_pos
        ) AS listed
    FROM file_detections
    GROUP BY transcript_key
)
SELECT
    transcript_key,
    audio_key,
    folder,
    modified_at,
    text,
    CASE
        WHEN doc IS NULL THEN 'BAD_JSON'
        WHEN text IS NULL THEN 'NO_TRANSCRIPT'
        WHEN NOT contains(text, '[PII]') THEN 'CLEAN'
        WHEN items IS NULL OR has_holes THEN 'BAD_ITEMS'
        ELSE 'PII'
    END AS status,
    CASE WHEN status = 'PII' THEN coalesce(listed, []) END AS detected
FROM parsed_files LEFT JOIN found USING (transcript_key) LEFT JOIN broken USING (transcript_key)
WHERE ends_with(transcript_key, '.json')
