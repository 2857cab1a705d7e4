WITH summed AS (
    SELECT
        *,
        list_sum(list_transform(
            regexp_extract_all(reverse(digits), '\d')::INT[],
            lambda digit, place: if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5)
        )) AS luhn_sum
    FROM call_spans
)
SELECT
    job_id, audio_key, entity_type, span_start, span_end,
    if(entity_type = 'CREDIT_DEBIT_NUMBER' AND luhn_sum % 10 <> 0, 0.5, 1.0)::DOUBLE AS confidence
FROM summed
