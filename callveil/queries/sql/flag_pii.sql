SELECT transcript_key, contains(text, '[PII]') AS contains_pii FROM parsed_files
