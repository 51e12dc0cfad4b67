SELECT * FROM ${complete_readings} WHERE isfinite(temperature)
