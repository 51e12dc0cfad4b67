SELECT 'typed' AS feed, sensor_id, ts, temperature, received_at AS arrived_at
FROM ${complete_readings}
UNION ALL
SELECT 'file', sensor_id, ts, temperature, received_at FROM ${line_readings}
UNION ALL
SELECT 'topic', sensor_id, ts, temperature, appended_at FROM ${topic_readings}
