SELECT line_id, sensor_id, ${last_temperature} AS last_temperature, temperature
FROM (SELECT *, line_id AS reading_id FROM ${line_readings})
QUALIFY ${step} > 10
