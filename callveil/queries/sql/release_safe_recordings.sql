WITH judged AS (
    SELECT
        r.audio_key,
        k.copy_key,
        CASE
            WHEN regexp_matches(r.audio_key, '^/|(^|/)\.\.(/|$)') THEN 'BAD_KEY'
            WHEN r.audio_key NOT IN (SELECT audio_key FROM playable_recordings) THEN 'UNPLAYABLE'
            WHEN f.status IS NULL THEN 'UNTRANSCRIBED'
            WHEN f.status NOT IN ('PII', 'CLEAN') THEN 'ANALYSIS_ERROR'
            WHEN transcript_key IN (SELECT transcript_key FROM audit_transcript_consistency WHERE finding <> 'UNTYPED')
                THEN 'INCONSISTENT'
            WHEN transcript_key IN (SELECT transcript_key FROM scan_residual_pii) THEN 'RESIDUAL_PII'
            WHEN f.status = 'CLEAN' THEN 'RELEASED_ORIGINAL'
            WHEN k.copy_key NOT IN (SELECT audio_key FROM recordings) THEN 'UNMUTED'
            WHEN v.verdict <> 'OK' THEN 'FAULTY_COPY'
            ELSE 'RELEASED_COPY'
        END AS earned
    FROM recordings AS r
    JOIN copy_keys AS k ON k.audio_key = r.audio_key
    LEFT JOIN file_statuses AS f ON f.transcript_key = 'redacted-' || r.audio_key || '.json'
    LEFT JOIN verify_muted_copies AS v ON v.audio_key = r.audio_key
    WHERE ends_with(r.audio_key, '.wav') AND NOT ends_with(r.audio_key, '-redacted.wav')
), decided AS (
    SELECT
        *,
        CASE earned WHEN 'RELEASED_ORIGINAL' THEN audio_key WHEN 'RELEASED_COPY' THEN copy_key END AS safe_key,
        list_bool_or([part IN ('', '.') OR strlen(part) > 255 FOR part IN string_split(safe_key, '/')]) AS refused
    FROM judged
)
SELECT
    d.audio_key, if(refused, 'REFUSED_KEY', earned) AS decision, r.audio_key AS released_key, sha256(content) AS sha256
FROM decided AS d LEFT JOIN recordings AS r ON r.audio_key = if(refused, NULL, safe_key)
