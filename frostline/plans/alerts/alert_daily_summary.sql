WITH ticks AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS reading_no,
        epoch_us(received_at) AS clock,
        ${last_temperature} AS last_temperature
    FROM ${measured_readings}
)
SELECT
    sensor_id,
    received_at::DATE AS arrival_day,
    count(*) AS reading_count,
    count(*) FILTER (temperature < 32) AS freeze_alerts,
    count(*) FILTER (${step} > 10) AS jump_alerts,
    count(due) AS rise_alerts
FROM ticks LEFT JOIN ${rise_timers} USING (reading_id)
GROUP BY sensor_id, arrival_day
