SELECT sensor_id, reading_id, ts, temperature
FROM ${timed_readings}
WHERE isfinite(temperature)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY ts DESC, received_at DESC, reading_id DESC
) = 1
