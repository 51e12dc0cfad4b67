'SensorReading(' || sensor_id || ',' || ts || ',' || ${temperature_text} || ')'
