SELECT r.audio_key, len(f.detected)::INT AS intervals, m.status, m.output_key, m.muted_frames, m.pcm_sha256
FROM reconcile_buckets AS r
JOIN file_statuses AS f ON f.transcript_key = 'redacted-' || r.audio_key || '.json'
JOIN mute_results AS m ON m.kind = 'transcript' AND m.id = f.transcript_key
WHERE r.state = 'UNMUTED'
