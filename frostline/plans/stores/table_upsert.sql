WITH changes AS (
    SELECT sensor_id AS sensor, last(temperature ORDER BY received_at, line_id) AS latest
    FROM ${line_readings}
    WHERE length(sensor_id) <= 20 AND isfinite(temperature)
    GROUP BY sensor_id
)
SELECT sensor, coalesce(latest, temp) AS temp FROM temperatures FULL JOIN changes USING (sensor)
