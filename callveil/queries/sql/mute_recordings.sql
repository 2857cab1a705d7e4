SELECT DISTINCT request_id, audio_key, coalesce(error_code, m.status) AS status, output_key, muted_frames, pcm_sha256
FROM mute_requests
JOIN validate_mute_requests USING (request_id)
LEFT JOIN mute_results AS m ON m.kind = 'request' AND m.id = request_id::VARCHAR
