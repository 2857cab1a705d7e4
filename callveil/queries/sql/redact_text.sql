-- Values are fenced with a control character, so they are the even pieces.
WITH fenced AS (
    SELECT
        doc_id,
        entity_type,
        string_split(regexp_replace(text, regex, '\1' || chr(1) || '\2' || chr(1), 'g'), chr(1)) AS pieces
    FROM (SELECT doc_id, replace(text, chr(1), chr(2)) AS text FROM documents)
    JOIN pii_rules ON regexp_matches(text, regex)
), spans AS (
    SELECT
        doc_id,
        entity_type,
        (sum(length(piece)) OVER (PARTITION BY doc_id, entity_type ORDER BY place))::BIGINT AS span_end,
        span_end - length(piece) AS span_start
    FROM (SELECT *, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM fenced)
    QUALIFY place % 2 = 0
), reached AS (
    SELECT
        *,
        coalesce(max(span_end) OVER (
            PARTITION BY doc_id ORDER BY span_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS reach
    FROM spans
)
SELECT
    doc_id,
    coalesce(string_agg(text[reach + 1:span_start] || '[PII]', '' ORDER BY span_start) FILTER (span_start >= reach), '')
        || text[coalesce(max(span_end), 0) + 1:] AS redacted_text,
    (count(*) FILTER (span_start >= reach))::INT AS tags,
    list_sort(list_distinct(list(entity_type))) AS entity_types
FROM documents LEFT JOIN reached USING (doc_id)
GROUP BY doc_id, text
