SELECT
    audio_key,
    coalesce(pos, -1)::INT AS pos,
    CASE WHEN rate IS NULL THEN 'ERROR' WHEN start_ms IS NULL THEN 'SILENT' ELSE 'WORD' END AS status,
    start_ms,
    end_ms,
    CASE WHEN status = 'WORD' THEN '<sound>' END AS content
FROM recordings LEFT JOIN playable_recordings USING (audio_key) LEFT JOIN sound_bursts USING (audio_key)
WHERE ends_with(audio_key, '.wav')
