SELECT
    sensor_id,
    count(*) AS reading_count,
    max(ts) AS max_ts,
    ${lowest_temperature} AS min_temperature
FROM ${topic_readings}
GROUP BY sensor_id
