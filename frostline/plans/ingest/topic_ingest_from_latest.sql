WITH joined AS (
    SELECT partition_id, max(record_offset) AS latest
    FROM topic_records
    WHERE appended_at < TIMESTAMP '2025-03-11'
    GROUP BY partition_id
)
SELECT partition_id, record_offset, sensor_id, ts, temperature
FROM ${topic_readings} LEFT JOIN joined USING (partition_id)
WHERE latest IS NULL OR record_offset > latest
