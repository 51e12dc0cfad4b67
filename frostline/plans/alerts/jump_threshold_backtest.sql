WITH steps AS (
    SELECT sensor_id, ${step} AS step, unnest([1, 2, 5, 10, 20]) AS threshold
    FROM (SELECT *, ${last_temperature} AS last_temperature FROM ${complete_readings})
),
per_sensor AS (
    SELECT threshold, count(*) AS alerts
    FROM steps
    WHERE step > threshold
    GROUP BY threshold, sensor_id
)
SELECT
    threshold,
    coalesce(sum(alerts), 0)::BIGINT AS alert_count,
    count(alerts) AS sensor_count,
    coalesce(max(alerts), 0) AS max_alerts_per_sensor
FROM (SELECT unnest([1, 2, 5, 10, 20]) AS threshold) LEFT JOIN per_sensor USING (threshold)
GROUP BY threshold
