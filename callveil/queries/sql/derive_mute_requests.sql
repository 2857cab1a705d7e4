SELECT
    transcript_key,
    audio_key,
    list_transform(detected, lambda found: {'start_time': found.start_time, 'end_time': found.end_time})
        AS mute_time_stamps
FROM file_statuses
WHERE status = 'PII'
