SELECT
    line_id,
    sensor_id,
    ts,
    temperature,
    CASE WHEN ts BETWEEN 0 AND 4294967295 THEN make_timestamp(ts * 1000000) END AS event_time,
    received_at::DATE AS arrival_day
FROM ${line_readings}
