WITH quiet AS (
    SELECT audio_key, count(*) AS silent
    FROM (SELECT audio_key, silence, unnest(frames) AS frame FROM playable_recordings)
    WHERE frame = silence
    GROUP BY audio_key
)
SELECT
    audio_key,
    CASE
        WHEN octet_length(content) = 0 THEN 'EMPTY'
        WHEN hex(content)[1:8] <> hex('RIFF') OR hex(content)[17:24] <> hex('WAVE') THEN 'NOT_WAV'
        WHEN rate IS NOT NULL THEN 'OK'
        ELSE 'BAD_WAV'
    END AS status,
    rate::INT AS sample_rate,
    channels::INT AS channels,
    bits::INT AS bits,
    frame_count AS frames,
    duration_ms,
    CASE WHEN status = 'OK' THEN coalesce(silent, 0) END AS silent_frames
FROM recordings LEFT JOIN playable_recordings USING (audio_key) LEFT JOIN quiet USING (audio_key)
