SELECT * FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
