SELECT reading_id, sensor_id, coalesce(${last_temperature}, 0) AS last_temperature, temperature
FROM ${complete_readings}
QUALIFY ${step} > 10
