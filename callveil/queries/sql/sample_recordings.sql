SELECT
    audio_key,
    sample_percent,
    ('0x' || md5('42:' || audio_key)[1:8])::BIGINT * 100 < sample_percent * 4294967296 AS kept,
    CASE WHEN NOT kept THEN 'PROBABILITY_SKIP_TRANSCRIPTION_S3_EVENT' END AS skip_reason
FROM (SELECT audio_key, unnest([0, 10, 30, 100]) AS sample_percent FROM recordings)
