SELECT audio_key, uploaded_at, uploaded_at + INTERVAL 15 MINUTE AS deadline
FROM transcription_latency
WHERE transcribed_at IS NULL OR transcribed_at > deadline
