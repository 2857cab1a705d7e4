WITH disclosed AS (
    SELECT
        s.transcript_key, s.audio_key,
        count(DISTINCT s.detection_pos)::INT AS secrets, min(s.start_ms) AS first_secret_ms
    FROM pii_detections AS s JOIN pii_detections AS c USING (transcript_key)
    WHERE s.entity_type IN ('CREDIT_DEBIT_CVV', 'PIN') AND c.entity_type = 'CREDIT_DEBIT_NUMBER'
        AND s.detection_pos <> c.detection_pos AND abs(s.start_ms - c.start_ms) <= 30000
    GROUP BY ALL
)
SELECT
    disclosed.*,
    transcript_key IN (
        SELECT transcript_key FROM pii_detections WHERE entity_type = 'CREDIT_DEBIT_EXPIRY' AND start_ms IS NOT NULL
    ) AS has_expiry,
    audio_key IN (SELECT audio_key FROM recordings) AS original_stored,
    copy_key IN (SELECT audio_key FROM recordings) AS has_copy
FROM disclosed JOIN copy_keys USING (audio_key)
