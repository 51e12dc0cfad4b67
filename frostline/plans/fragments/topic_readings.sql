SELECT * FROM (
    SELECT *, unnest(${line_fields}) FROM (SELECT DISTINCT *, payload AS line FROM topic_records)
)
WHERE ts IS NOT NULL AND temperature IS NOT NULL
