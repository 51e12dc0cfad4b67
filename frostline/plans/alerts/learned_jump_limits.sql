WITH steps AS (
    SELECT
        reading_id,
        sensor_id,
        abs(temperature - ${last_temperature}) AS step,
        received_at < TIMESTAMP '2025-03-12' AS trains
    FROM ${measured_readings}
),
limits AS (
    SELECT sensor_id, 4 * list(step ORDER BY step)[(95 * count(*) + 99) // 100] AS own_limit
    FROM steps
    WHERE trains AND step IS NOT NULL
    GROUP BY sensor_id
    HAVING count(*) >= 30
)
SELECT
    reading_id,
    sensor_id,
    step,
    coalesce(own_limit, 10) AS jump_limit,
    own_limit IS NOT NULL AS learned
FROM steps LEFT JOIN limits USING (sensor_id)
WHERE NOT trains AND step > jump_limit
