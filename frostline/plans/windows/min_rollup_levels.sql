SELECT
    sensor_id,
    size_seconds,
    ts - ts % size_seconds AS window_start,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    count(*) AS reading_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS size_seconds FROM ${timed_readings})
WHERE isfinite(temperature)
GROUP BY sensor_id, size_seconds, window_start
