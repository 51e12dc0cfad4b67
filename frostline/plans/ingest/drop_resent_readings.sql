SELECT * FROM ${complete_readings}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts, temperature ORDER BY received_at, reading_id
) = 1
