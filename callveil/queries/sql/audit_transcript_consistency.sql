WITH facts AS (
    SELECT
        transcript_key,
        (len(string_split(text, '[PII]')) - 1)::INT AS text_tags,
        count(detection_pos)::INT AS detections,
        count(*) FILTER (is_timed) AS timed,
        count(*) FILTER (len(list_filter(redactions, lambda entry: entry.type IS NOT NULL)) > 0) AS typed,
        bool_or(is_timed AND end_ms > duration_ms) AS past_end
    FROM parsed_files LEFT JOIN file_detections USING (transcript_key) LEFT JOIN playable_recordings USING (audio_key)
    WHERE text IS NOT NULL
    GROUP BY ALL
), checked AS (
    SELECT
        transcript_key,
        unnest([
            if(text_tags > 0 AND detections = 0, 'TEXT_ONLY', NULL),
            if(text_tags = 0 AND detections > 0, 'ITEMS_ONLY', NULL),
            if(text_tags > 0 AND detections > 0 AND text_tags <> detections, 'COUNT_DIFFERS', NULL),
            if(timed < detections, 'BAD_TIMES', NULL),
            if(typed < detections, 'UNTYPED', NULL),
            if(past_end, 'PAST_END', NULL)
        ]) AS finding,
        text_tags,
        detections
    FROM facts
)
SELECT * FROM checked WHERE finding IS NOT NULL
