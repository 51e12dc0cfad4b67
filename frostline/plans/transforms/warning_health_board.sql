WITH reports AS (
    SELECT
        *,
        temperature > 30 AND NOT isnan(temperature) AS warns,
        lag(warns) OVER in_order AS warned,
        lead(reading_id) OVER in_order IS NULL AS is_last
    FROM ${complete_readings}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, reading_id)
)
SELECT
    sensor_id,
    if(bool_or(is_last AND warns), 'warning', 'health') AS status,
    max(temperature) FILTER (is_last AND warns) AS temperature,
    max(received_at) FILTER (warns IS DISTINCT FROM warned) AS status_since,
    count(*) FILTER (warns) AS warning_count,
    count(*) FILTER (NOT warns) AS health_count,
    count(*) FILTER (warns <> warned) AS flips
FROM reports
GROUP BY sensor_id
