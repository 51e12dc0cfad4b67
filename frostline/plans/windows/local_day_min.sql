SELECT
    sensor_id,
    make_timestamp((ts + 28800) * 1000000)::DATE AS local_day,
    ts - (ts + 28800) % 86400 AS window_start,
    min(temperature) AS min_temperature,
    first(ts ORDER BY temperature, ts) AS min_ts,
    count(*) AS reading_count
FROM ${timed_readings}
WHERE isfinite(temperature)
GROUP BY sensor_id, local_day, window_start
