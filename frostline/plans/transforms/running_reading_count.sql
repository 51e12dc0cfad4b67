SELECT
    reading_id,
    sensor_id,
    row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS sensor_count,
    row_number() OVER (ORDER BY received_at, reading_id) AS total_count
FROM ${complete_readings}
