WITH stored AS (
    SELECT sensor AS sensor_id, max(temp) AS temp
    FROM temperatures
    WHERE isfinite(temp)
    GROUP BY sensor
)
SELECT
    reading_id,
    sensor_id,
    coalesce(${last_temperature}, temp) AS last_temperature,
    temperature,
    ${last_temperature} IS NULL AS from_store
FROM ${complete_readings} LEFT JOIN stored USING (sensor_id)
QUALIFY ${step} > 10
