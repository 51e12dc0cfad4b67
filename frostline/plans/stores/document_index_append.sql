SELECT sensor_id, temperature, ts FROM sensor_documents
UNION ALL
SELECT sensor_id, ${temperature_text}, ts::VARCHAR FROM ${line_readings}
