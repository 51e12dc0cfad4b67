SELECT *, ts IS NOT NULL AND temperature IS NOT NULL AS is_valid
FROM (SELECT *, unnest(${line_fields}) FROM reading_lines)
