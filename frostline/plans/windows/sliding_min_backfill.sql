SELECT
    sensor_id,
    window_start,
    window_start + 15 AS window_end,
    ${lowest_temperature} AS min_temperature,
    count(*) AS reading_count
FROM (SELECT *, ts - ts % 5 - unnest([0, 5, 10]) AS window_start FROM ${timed_readings})
GROUP BY sensor_id, window_start
