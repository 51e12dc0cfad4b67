SELECT
    reading_id,
    sensor_id,
    count(*) OVER in_order AS running_count,
    sum(temperature) OVER in_order AS running_sum
FROM ${measured_readings}
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, reading_id)
