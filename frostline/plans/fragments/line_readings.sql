SELECT line_id, received_at, sensor_id, ts, temperature FROM ${parsed_lines} WHERE is_valid
