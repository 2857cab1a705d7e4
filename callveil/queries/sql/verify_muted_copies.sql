WITH pairs AS (
    SELECT
        k.audio_key, f.transcript_key, o.rate, o.silence, o.frames AS original_frames, c.frames AS copied_frames,
        CASE
            WHEN o.rate IS NULL OR c.rate IS NULL THEN 'UNREADABLE'
            WHEN [o.rate, o.channels, o.bits, o.frame_count] <> [c.rate, c.channels, c.bits, c.frame_count]
                THEN 'FORMAT_CHANGED'
            WHEN f.transcript_key NOT IN (SELECT transcript_key FROM file_detections WHERE is_timed) THEN 'UNVERIFIABLE'
        END AS obstacle
    FROM copy_keys AS k
    JOIN transcript_files AS f ON f.transcript_key = 'redacted-' || k.audio_key || '.json'
    LEFT JOIN playable_recordings AS o ON o.audio_key = k.audio_key
    LEFT JOIN playable_recordings AS c ON c.audio_key = k.copy_key
    WHERE k.audio_key IN (SELECT audio_key FROM recordings) AND k.copy_key IN (SELECT audio_key FROM recordings)
), compared AS (
    SELECT
        *,
        EXISTS (
            FROM file_detections AS d
            WHERE d.transcript_key = p.transcript_key AND place * 1000 BETWEEN start_ms * rate AND end_ms * rate
        ) AS is_due
    FROM (
        SELECT
            audio_key, transcript_key, rate, silence, generate_subscripts(original_frames, 1) - 1 AS place,
            unnest(original_frames) AS original, unnest(copied_frames) AS copied
        FROM pairs
        WHERE obstacle IS NULL
    ) AS p
)
SELECT
    audio_key,
    coalesce(obstacle, if(bool_or(is_due AND copied <> silence), 'LEAK', 'OK')) AS verdict,
    CASE WHEN obstacle IS NULL THEN count(*) FILTER (is_due) END AS due_frames,
    CASE WHEN obstacle IS NULL THEN count(*) FILTER (is_due AND copied <> silence) END AS audible_frames,
    CASE WHEN obstacle IS NULL THEN count(*) FILTER (NOT is_due AND copied <> original) END AS extra_frames
FROM (SELECT audio_key, obstacle FROM pairs) LEFT JOIN compared USING (audio_key)
GROUP BY audio_key, obstacle
