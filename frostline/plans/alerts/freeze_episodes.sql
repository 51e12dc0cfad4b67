WITH ahead AS (
    SELECT
        *,
        first_value(
            CASE WHEN temperature >= 32 THEN {'id': reading_id, 'arrival': received_at} END
            IGNORE NULLS
        ) OVER (
            PARTITION BY sensor_id ORDER BY received_at, reading_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS thaw
    FROM ${measured_readings}
)
SELECT
    first(reading_id ORDER BY received_at, reading_id) AS first_reading_id,
    sensor_id,
    min(received_at) AS started_at,
    thaw.arrival AS recovered_at,
    count(*) AS reading_count,
    min(temperature) AS min_temperature
FROM ahead
WHERE temperature < 32
GROUP BY sensor_id, thaw
