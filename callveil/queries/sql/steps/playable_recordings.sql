-- The playable recordings with their frames in hexadecimal, found by walking the chunks of each file.
WITH RECURSIVE chunks(audio_key, place, name, payload, rest) AS (
    SELECT audio_key, 0, '', '', hex(content)[25:]
    FROM recordings
    WHERE hex(content)[1:8] = hex('RIFF') AND hex(content)[17:24] = hex('WAVE')
    UNION ALL
    SELECT audio_key, place + 1, rest[1:8], rest[17:16 + 2 * size], rest[17 + 2 * (size + size % 2):]
    FROM (
        SELECT *, ('0x0' || rest[15:16] || rest[13:14] || rest[11:12] || rest[9:10])::BIGINT AS size FROM chunks
    )
    WHERE length(rest) >= 16 + 2 * size
), parts AS (
    SELECT
        audio_key,
        arg_min(payload, place) FILTER (name = hex('fmt ')) AS head,
        arg_min(payload, place) FILTER (name = hex('data')) AS samples
    FROM chunks
    GROUP BY audio_key
), headers AS (
    SELECT
        audio_key,
        samples,
        ('0x0' || head[7:8] || head[5:6])::BIGINT AS channels,
        ('0x0' || head[15:16] || head[13:14] || head[11:12] || head[9:10])::BIGINT AS rate,
        ('0x0' || head[31:32] || head[29:30])::BIGINT AS bits
    FROM parts
    WHERE samples IS NOT NULL AND length(head) >= 32 AND head[1:4] = '0100'
)
SELECT
    audio_key,
    channels,
    rate,
    bits,
    regexp_extract_all(samples, '.{' || greatest(channels * bits // 4, 1) || '}') AS frames,
    len(frames) AS frame_count,
    frame_count * 1000 // nullif(rate, 0) AS duration_ms,
    repeat(if(bits = 8, '80', '00'), channels * bits // 8) AS silence
FROM headers
WHERE channels > 0 AND rate > 0 AND bits IN (8, 16, 24, 32)
