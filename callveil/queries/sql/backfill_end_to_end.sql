SELECT
    request_id,
    count(key_pos) AS jobs,
    count(*) FILTER (NOT is_stored) AS not_found,
    count(*) FILTER (outcome = 'NOT_TRANSCRIBED') AS not_transcribed,
    count(*) FILTER (outcome = 'CLEAN') AS clean,
    count(*) FILTER (outcome = 'MUTED') AS muted,
    count(*) FILTER (notified AND outcome <> 'MUTED') AS mute_failed,
    coalesce(sum(muted_frames), 0)::BIGINT AS muted_frames
FROM transcribe_requests LEFT JOIN requested_keys USING (request_id) LEFT JOIN key_outcomes USING (audio_key)
GROUP BY request_id
