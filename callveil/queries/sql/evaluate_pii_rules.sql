-- Values are fenced with a control character, so they are the even pieces.
WITH marked AS (
    FROM reviewed_calls WHERE excerpt IS NOT NULL AND pii_spans IS NOT NULL
), fenced AS (
    SELECT
        review_id,
        entity_type,
        string_split(regexp_replace(excerpt, regex, '\1' || chr(1) || '\2' || chr(1), 'g'), chr(1)) AS pieces
    FROM marked JOIN pii_rules ON regexp_matches(excerpt, regex)
), found AS (
    SELECT
        review_id,
        entity_type,
        sum(length(piece)) OVER (PARTITION BY review_id, entity_type ORDER BY place) AS span_end,
        span_end - length(piece) AS span_start,
        true AS is_predicted
    FROM (SELECT *, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM fenced)
    QUALIFY place % 2 = 0
), truth AS (
    SELECT DISTINCT *, true AS is_labelled
    FROM (SELECT review_id, unnest(pii_spans, recursive := true) FROM marked)
    WHERE span_start IS NOT NULL AND span_end IS NOT NULL AND entity_type IS NOT NULL
)
SELECT
    entity_type,
    count(is_predicted) AS predicted,
    count(is_labelled) AS labelled,
    count(*) FILTER (is_predicted AND is_labelled) AS hits,
    hits / nullif(predicted, 0) AS span_precision,
    hits / nullif(labelled, 0) AS span_recall
FROM (FROM found FULL JOIN truth USING (review_id, entity_type, span_start, span_end))
FULL JOIN pii_rules USING (entity_type)
GROUP BY entity_type
