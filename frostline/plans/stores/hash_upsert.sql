WITH entries AS (
    SELECT sensor_id, last(${temperature_text} ORDER BY received_at, line_id) AS latest
    FROM ${line_readings}
    GROUP BY sensor_id
)
SELECT sensor_id, coalesce(latest, temperature) AS temperature
FROM sensor_temperature FULL JOIN entries USING (sensor_id)
