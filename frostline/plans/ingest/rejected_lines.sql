SELECT
    line_id,
    file_name,
    line,
    CASE
        WHEN len(string_split(line, ',')) < 3 THEN 'too_few_fields'
        WHEN ts IS NULL THEN 'bad_ts'
        ELSE 'bad_temperature'
    END AS reason
FROM ${parsed_lines}
WHERE NOT is_valid
