WITH valid AS (
    SELECT
        *,
        temperature > 30 AND NOT isnan(temperature) AS is_high,
        row_number() OVER in_order - 1 AS steps,
        ${reduced_ts} AS reduced_ts
    FROM ${line_readings}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, line_id)
)
SELECT
    unnest(['all', 'union', if(is_high, 'high', 'low')]) AS branch,
    line_id,
    sensor_id,
    ts,
    temperature,
    NULL AS status
FROM valid
UNION ALL
SELECT 'prefix', line_id, sensor_id, ts, temperature, NULL
FROM valid
WHERE starts_with(sensor_id, 'sensor_1')
UNION ALL
SELECT
    'status',
    line_id,
    sensor_id,
    NULL,
    if(is_high, temperature, NULL),
    if(is_high, 'warning', 'health')
FROM valid
UNION ALL
SELECT
    'reduced',
    line_id,
    sensor_id,
    reduced_ts,
    if(steps = 0, temperature, temperature + 10),
    NULL
FROM valid
