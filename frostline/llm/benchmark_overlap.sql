WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
        unnest(range(len(words))) AS place,
        unnest([words[n + 1:n + 10] FOR n IN range(len(words))]) AS ahead
    FROM texts
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + item.size)) AS place
    FROM places AS doc JOIN places AS item
        ON doc.ahead[1] = item.ahead[1] AND doc.ahead[1:item.size] = item.ahead
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND len(item.ahead) = item.size
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
