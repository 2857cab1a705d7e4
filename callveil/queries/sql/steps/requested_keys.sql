-- Every entry of every backfill request, and whether its recording exists.
SELECT *, coalesce(audio_key IN (SELECT audio_key FROM recordings), false) AS is_stored
FROM (
    SELECT
        request_id,
        received_at,
        language_code,
        (generate_subscripts(object_keys, 1) - 1)::INT AS key_pos,
        unnest(object_keys) AS audio_key
    FROM transcribe_requests
)
