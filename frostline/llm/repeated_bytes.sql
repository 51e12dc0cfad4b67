WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM places
), judged AS (
    SELECT *, strlen(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
