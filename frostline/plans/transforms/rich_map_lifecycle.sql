SELECT reading_id, sensor_id, ts, (temperature - 32) / 1.8::DOUBLE AS celsius
FROM ${complete_readings}
