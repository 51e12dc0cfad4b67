WITH surrounded AS (
    SELECT *, lag(temperature) OVER in_order AS earlier, lead(temperature) OVER in_order AS later
    FROM ${complete_readings}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, reading_id)
)
SELECT
    sensor_id,
    reading_id,
    CASE
        WHEN NOT isfinite(temperature) THEN 'fault'
        WHEN NOT isfinite(later) THEN 'unresolved'
        WHEN abs(later - earlier) <= 10 THEN 'spike'
        ELSE 'shift'
    END AS verdict
FROM surrounded
WHERE NOT isfinite(temperature)
    OR (isfinite(earlier) AND abs(temperature - earlier) > 10 AND later IS NOT NULL)
