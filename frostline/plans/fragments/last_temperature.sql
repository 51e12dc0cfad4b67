lag(temperature) OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id)
