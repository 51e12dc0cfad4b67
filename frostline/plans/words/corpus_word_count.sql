SELECT lang, word, count(*) AS word_count, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents)
GROUP BY lang, word
