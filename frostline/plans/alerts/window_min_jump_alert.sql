WITH minima AS (
    SELECT sensor_id, ts - ts % 10 AS window_start, min(temperature) AS lowest
    FROM ${timed_readings}
    WHERE isfinite(temperature)
    GROUP BY sensor_id, window_start
)
SELECT w.sensor_id, w.window_start, earlier.lowest AS previous_min, w.lowest AS min_temperature
FROM minima w
JOIN minima earlier
    ON earlier.sensor_id = w.sensor_id AND earlier.window_start = w.window_start - 10
WHERE abs(w.lowest - earlier.lowest) > 10
