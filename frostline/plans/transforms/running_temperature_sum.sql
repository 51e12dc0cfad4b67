SELECT
    reading_id,
    sensor_id,
    sum(temperature) OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS running_sum
FROM ${measured_readings}
