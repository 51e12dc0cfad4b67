WITH ticks AS MATERIALIZED (
    SELECT
        sensor_id,
        row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, line_id) AS reading_no,
        line_id AS reading_id,
        epoch_us(received_at) AS clock,
        temperature
    FROM ${line_readings}
)
SELECT
    sensor_id,
    make_timestamp(due) AS alert_at,
    'sensor_' || sensor_id || '温度连续上升' AS message
FROM ${rise_timers} JOIN ticks USING (reading_id)
