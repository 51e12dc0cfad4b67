SELECT line_id, received_at, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
FROM (
    SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS words
    FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
)
