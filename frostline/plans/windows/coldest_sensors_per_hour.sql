SELECT
    hour_start,
    (row_number() OVER ranking)::INTEGER AS place,
    sensor_id,
    min(temperature) AS min_temperature
FROM (SELECT *, ts - ts % 3600 AS hour_start FROM ${timed_readings})
WHERE isfinite(temperature)
GROUP BY hour_start, sensor_id
WINDOW ranking AS (PARTITION BY hour_start ORDER BY min(temperature), sensor_id)
QUALIFY place <= 3
