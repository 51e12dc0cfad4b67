SELECT reading_id, sensor_id, lag(temperature) OVER in_order AS last_temperature, temperature
FROM ${complete_readings}
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, reading_id)
QUALIFY ${step} > 10 AND received_at < lag(received_at) OVER in_order + INTERVAL 60 SECOND
