SELECT
    sensor_id,
    count(*) AS reading_count,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(temperature) AS mean_temperature,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM ${measured_readings}
GROUP BY sensor_id
