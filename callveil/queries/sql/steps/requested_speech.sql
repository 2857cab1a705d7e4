-- The bursts of sound in every requested recording, whatever its suffix, for each language that it is requested in.
SELECT
    audio_key,
    language_code,
    CASE WHEN content IS NULL THEN 'NOT_FOUND' WHEN rate IS NULL THEN 'ERROR' ELSE 'TRANSCRIBED' END AS status,
    CASE WHEN status = 'TRANSCRIBED' THEN coalesce(bursts, 0) END::INT AS word_count,
    CASE WHEN status = 'TRANSCRIBED' THEN coalesce(length_ms, 0) END::BIGINT AS speech_ms
FROM (SELECT DISTINCT audio_key, language_code FROM plan_transcription_jobs WHERE audio_key IS NOT NULL)
LEFT JOIN recordings USING (audio_key)
LEFT JOIN playable_recordings USING (audio_key)
LEFT JOIN (
    SELECT audio_key, count(*) AS bursts, sum(end_ms - start_ms) AS length_ms FROM sound_bursts GROUP BY audio_key
) USING (audio_key)
