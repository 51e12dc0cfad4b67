SELECT
    first(reading_id ORDER BY received_at, reading_id) AS first_reading_id,
    sensor_id,
    temperature,
    count(*) AS reading_count,
    min(received_at) AS started_at,
    max(received_at) AS ended_at
FROM (
    SELECT *, row_number() OVER all_values - row_number() OVER same_value AS others_before
    FROM ${measured_readings}
    WINDOW
        all_values AS (PARTITION BY sensor_id ORDER BY received_at, reading_id),
        same_value AS (PARTITION BY sensor_id, temperature ORDER BY received_at, reading_id)
)
GROUP BY sensor_id, temperature, others_before
HAVING count(*) >= 20
