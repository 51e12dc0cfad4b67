SELECT
    line_id,
    word_no,
    word,
    row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, word_no) AS running_count
FROM ${line_words}
