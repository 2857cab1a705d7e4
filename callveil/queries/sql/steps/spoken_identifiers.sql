-- Every identifier in every call, without differences of case and separators.
SELECT
    job_id,
    audio_key,
    entity_type,
    CASE entity_type WHEN 'EMAIL' THEN lower(matched) WHEN 'PHONE' THEN right(digits, 10) ELSE digits END AS normal
FROM call_spans
WHERE entity_type IN ('BANK_ACCOUNT_NUMBER', 'CREDIT_DEBIT_NUMBER', 'EMAIL', 'PHONE', 'SSN')
