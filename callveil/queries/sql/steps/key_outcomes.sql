-- How the whole flow ends for each stored recording.
SELECT
    r.audio_key,
    CASE WHEN t.audio_key IS NULL THEN 'NOT_TRANSCRIBED' ELSE coalesce(m.status, 'CLEAN') END AS outcome,
    t.detections,
    m.output_key,
    m.muted_frames,
    m.pcm_sha256,
    m.status IS NOT NULL AS notified
FROM recordings AS r
LEFT JOIN write_redacted_transcripts AS t ON t.audio_key = r.audio_key
LEFT JOIN mute_results AS m ON m.kind = 'call' AND m.id = r.audio_key
