SELECT word, count(*) AS word_count, count(DISTINCT line_id) AS line_count
FROM ${line_words}
GROUP BY word
