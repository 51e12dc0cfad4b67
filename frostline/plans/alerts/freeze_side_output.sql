SELECT line_id, 'main' AS channel, sensor_id, ts, temperature, NULL AS message
FROM ${line_readings}
WHERE temperature >= 32 OR isnan(temperature)
UNION ALL
SELECT line_id, 'freezing alert', NULL, NULL, NULL, 'freezing alert for ' || sensor_id
FROM ${line_readings}
WHERE temperature < 32
