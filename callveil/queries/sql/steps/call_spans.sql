-- Every rule match in every call. Values are fenced with a control character, so they are the even pieces.
WITH fenced AS (
    SELECT
        job_id,
        audio_key,
        entity_type,
        string_split(regexp_replace(text, regex, '\1' || chr(1) || '\2' || chr(1), 'g'), chr(1)) AS pieces
    FROM call_texts JOIN pii_rules ON regexp_matches(text, regex)
), pieces AS (
    SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM fenced
)
SELECT
    job_id,
    audio_key,
    entity_type,
    piece AS matched,
    regexp_replace(piece, '\D', '', 'g') AS digits,
    (sum(length(piece)) OVER (PARTITION BY job_id, audio_key, entity_type ORDER BY place))::INT AS span_end,
    (span_end - length(piece))::INT AS span_start
FROM pieces
QUALIFY place % 2 = 0
