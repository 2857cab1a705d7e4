SELECT
    v.audio_key,
    v.verdict,
    (SELECT count(*) FROM file_detections WHERE transcript_key = m.id AND NOT is_timed)::INT AS untimed,
    m.status,
    m.output_key,
    m.muted_frames,
    m.pcm_sha256
FROM verify_muted_copies AS v
LEFT JOIN mute_results AS m ON m.kind = 'repair' AND m.id = 'redacted-' || v.audio_key || '.json'
WHERE v.verdict <> 'OK'
