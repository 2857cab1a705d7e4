SELECT audio_key, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM spoken_words
GROUP BY audio_key
QUALIFY estimated_rows * 1000 >= total_rows
