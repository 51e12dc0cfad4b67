SELECT 'collection' AS source, ${record_text} AS content FROM ${complete_readings}
UNION ALL
SELECT 'element', literal FROM mixed_elements WHERE literal IS NOT NULL
UNION ALL
SELECT 'file', line FROM reading_lines
UNION ALL
SELECT 'topic', payload FROM (SELECT DISTINCT * FROM topic_records) WHERE payload IS NOT NULL
