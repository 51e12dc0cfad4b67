WITH ticks AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER in_time AS reading_no,
        ts * 1000000 AS clock
    FROM ${timed_readings}
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts, received_at, reading_id)
)
SELECT
    sensor_id,
    ts + 10 AS alert_ts,
    reading_id AS start_reading_id,
    temperature AS start_temperature
FROM ${rise_timers} JOIN ticks USING (reading_id)
WHERE due <= (SELECT max(clock) FROM ticks)
