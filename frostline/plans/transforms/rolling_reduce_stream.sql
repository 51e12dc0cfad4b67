SELECT
    line_id,
    sensor_id,
    ${reduced_ts} AS ts,
    if(row_number() OVER in_order = 1, temperature, temperature + 10) AS temperature
FROM ${line_readings}
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, line_id)
