-- The bursts of loud frames in every playable recording.
-- A sample is loud from an eighth of full scale. Its top byte decides, except right at the negative limit.
WITH samples AS (
    SELECT audio_key, rate, bits, generate_subscripts(frames, 1) - 1 AS place, unnest(frames)[1:bits // 4] AS bytes
    FROM playable_recordings
), loud AS (
    SELECT *, (place - lag(place) OVER (PARTITION BY audio_key ORDER BY place)) * 1000 >= 40 * rate AS after_pause
    FROM (SELECT *, right(bytes, 2) AS top FROM samples)
    WHERE if(bits = 8, top >= '90' OR top <= '70', top BETWEEN '10' AND 'EF' OR regexp_full_match(bytes, '0+F0'))
)
SELECT audio_key, pos, min(place * 1000 // rate) AS start_ms, max(place * 1000 // rate) AS end_ms
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY audio_key ORDER BY place) AS pos FROM loud)
GROUP BY ALL
