-- The result of each piece of muting work, decided frame by frame.
WITH masked AS (
    SELECT
        *,
        CASE
            WHEN coalesce(audio_key, '') = '' THEN 'NO_KEY'
            WHEN intervals IS NULL THEN 'NO_INTERVALS'
            WHEN regexp_matches(audio_key, '^/|(^|/)\.\.(/|$)') THEN 'BAD_KEY'
            WHEN len(list_filter(intervals, lambda t: t[1] BETWEEN 0 AND t[2])) < len(intervals) THEN 'BAD_INTERVAL'
            WHEN audio_key NOT IN (SELECT audio_key FROM recordings) THEN 'NOT_FOUND'
            WHEN frames IS NULL THEN 'UNSUPPORTED_FORMAT'
            WHEN kind = 'key' THEN 'MUTED'
            WHEN list_bool_or([part IN ('', '.') OR strlen(part) > 255 FOR part IN string_split(copy_key, '/')])
                THEN 'REFUSED_KEY'
            ELSE 'MUTED'
        END AS status
    FROM mute_work LEFT JOIN playable_recordings USING (audio_key) LEFT JOIN copy_keys USING (audio_key)
), every_frame AS (
    SELECT kind, id, rate, silence, generate_subscripts(frames, 1) - 1 AS place, unnest(frames) AS frame
    FROM masked
    WHERE status = 'MUTED'
), due AS (
    SELECT DISTINCT kind, id, place, true AS is_due
    FROM (
        SELECT *, unnest(range(t[1] * rate // 1000, least(t[2] * rate // 1000 + 1, frame_count))) AS place
        FROM (SELECT kind, id, rate, frame_count, unnest(intervals) AS t FROM masked WHERE status = 'MUTED')
    )
    WHERE place * 1000 BETWEEN t[1] * rate AND t[2] * rate
), rewritten AS (
    SELECT kind, id, count(is_due) AS muted, string_agg(if(is_due, silence, frame), '' ORDER BY place) AS samples
    FROM every_frame LEFT JOIN due USING (kind, id, place)
    GROUP BY kind, id
)
SELECT
    kind,
    id,
    status,
    CASE WHEN status = 'MUTED' THEN copy_key END AS output_key,
    CASE WHEN status = 'MUTED' THEN coalesce(muted, 0) END AS muted_frames,
    CASE WHEN status = 'MUTED' THEN sha256(unhex(coalesce(samples, ''))) END AS pcm_sha256
FROM masked LEFT JOIN rewritten USING (kind, id)
