SELECT
    sensor_id,
    time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
    ${lowest_temperature} AS min_temperature,
    count(*) AS reading_count
FROM ${complete_readings}
GROUP BY sensor_id, window_start
