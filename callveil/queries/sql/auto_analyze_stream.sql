SELECT
    r.delivery_id,
    r.record_pos,
    r.object_key AS transcript_key,
    regexp_replace(left(r.object_key, -5), '^redacted-|(/)redacted-([^/]*)$', '\1\2') AS audio_key,
    coalesce(f.status, 'NOT_FOUND') AS status,
    m.status AS mute_status,
    m.output_key,
    m.muted_frames,
    m.pcm_sha256,
    f.status IS NOT DISTINCT FROM 'PII' AS notified
FROM storage_records AS r
LEFT JOIN file_statuses AS f ON f.transcript_key = r.object_key
LEFT JOIN mute_results AS m ON m.kind = 'transcript' AND m.id = r.object_key
WHERE r.is_arrival
