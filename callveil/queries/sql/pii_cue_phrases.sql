WITH cues AS (
    SELECT m.entity_type, lower(a.content || ' ' || b.content) AS cue, count(*) AS mentions
    FROM merge_split_detections AS m
    JOIN file_items AS a ON a.transcript_key = m.transcript_key AND a.item_pos = m.first_item_pos - 2
    JOIN file_items AS b ON b.transcript_key = m.transcript_key AND b.item_pos = m.first_item_pos - 1
    WHERE NOT a.is_pii AND NOT b.is_pii AND cue IS NOT NULL
    GROUP BY ALL
)
SELECT
    entity_type,
    (row_number() OVER (PARTITION BY entity_type ORDER BY mentions DESC, cue))::INT AS place,
    cue,
    mentions
FROM cues
QUALIFY place <= 10
