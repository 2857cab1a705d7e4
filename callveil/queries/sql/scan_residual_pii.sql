SELECT
    transcript_key,
    entity_type,
    len(regexp_extract_all(text, regex))::INT AS leaks,
    (strpos(regexp_replace(text, regex, '\1' || chr(1)), chr(1)) - 1)::INT AS first_start,
    NOT contains(text, '[PII]') AS reported_clean
FROM parsed_files JOIN pii_rules ON regexp_matches(text, regex)
