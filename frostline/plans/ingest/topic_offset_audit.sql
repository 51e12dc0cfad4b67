SELECT
    partition_id,
    count(*) AS deliveries,
    count(DISTINCT record_offset) AS records,
    deliveries - records AS redeliveries,
    min(record_offset) AS first_offset,
    max(record_offset) + 1 AS next_offset,
    count(*) FILTER (advance > 1) AS gaps,
    next_offset - first_offset - records AS missing_offsets,
    greatest(max(advance) - 1, 0) AS longest_gap
FROM (
    SELECT *, record_offset - lag(record_offset) OVER in_order AS advance
    FROM topic_records
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset)
)
GROUP BY partition_id
