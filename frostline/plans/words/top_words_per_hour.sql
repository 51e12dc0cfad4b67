SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, word))::INTEGER AS place,
    word,
    count(*) AS word_count
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, unnest(string_split(line, ' ')) AS word
    FROM text_lines
)
WHERE word <> ''
GROUP BY hour_start, word
QUALIFY place <= 10
