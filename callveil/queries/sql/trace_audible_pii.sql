WITH spans AS (
    SELECT
        job_id, audio_key, span.first_pos, span.last_pos, span.entity_type,
        min(start_ms) AS start_ms, max(end_ms) AS end_ms
    FROM (SELECT job_id, unnest(pii_spans) AS span FROM job_reviews)
    JOIN call_texts USING (job_id)
    JOIN call_words USING (job_id, audio_key)
    WHERE is_newest AND span.entity_type IS NOT NULL AND pos BETWEEN span.first_pos AND span.last_pos
    GROUP BY ALL
), located AS (
    SELECT
        *,
        regexp_replace(audio_key, '(?s)^(.*/)?(\.*[^./][^/]*?|\.*)(\.[^./]*)?$', '\1\2-redacted\3') AS copy_key,
        copy_key IN (SELECT audio_key FROM recordings) AS has_copy
    FROM spans
), measured AS (
    SELECT
        s.*,
        CASE WHEN start_ms <= end_ms THEN len([
            frame FOR frame, place IN p.frames
            IF frame <> p.silence AND (place - 1) * 1000 BETWEEN start_ms * p.rate AND end_ms * p.rate
        ]) END AS audible_frames
    FROM located AS s LEFT JOIN playable_recordings AS p ON p.audio_key = if(has_copy, copy_key, s.audio_key)
)
SELECT
    job_id, m.audio_key, first_pos, last_pos, entity_type, start_ms, end_ms,
    CASE
        WHEN NOT has_copy AND m.audio_key NOT IN (SELECT audio_key FROM recordings) THEN 'NO_AUDIO'
        WHEN audible_frames IS NULL THEN 'UNCHECKABLE'
        WHEN audible_frames = 0 THEN 'SILENT'
        WHEN coalesce(t.status, '') NOT IN ('PII', 'CLEAN') THEN 'UNANALYZED'
        WHEN t.status = 'CLEAN' OR NOT EXISTS (
            FROM file_detections AS d
            WHERE d.transcript_key = t.transcript_key AND is_timed AND d.start_ms <= m.end_ms AND m.start_ms <= d.end_ms
        ) THEN 'UNDETECTED'
        WHEN NOT has_copy THEN 'UNMUTED'
        ELSE 'LEAK'
    END AS finding,
    audible_frames
FROM measured AS m LEFT JOIN file_statuses AS t ON t.transcript_key = 'redacted-' || m.audio_key || '.json'
