SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (NOT is_valid) AS bad_lines,
    first(line_id ORDER BY received_at, line_id) FILTER (NOT is_valid) AS first_bad_line_id,
    if(bool_and(is_valid), 'loaded', 'failed') AS status,
    if(bool_and(is_valid), count(*), 0) AS loaded_rows
FROM ${parsed_lines}
GROUP BY file_name
