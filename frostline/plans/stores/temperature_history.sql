WITH changes AS (
    SELECT *, row_number() OVER in_order AS reading_no, count(*) OVER sensor AS readings
    FROM ${measured_readings}
    WINDOW sensor AS (PARTITION BY sensor_id), in_order AS (sensor ORDER BY received_at, reading_id)
    QUALIFY temperature IS DISTINCT FROM lag(temperature) OVER in_order
)
SELECT
    reading_id,
    sensor_id,
    row_number() OVER versions AS version,
    temperature,
    received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to,
    coalesce(lead(reading_no) OVER versions, readings + 1) - reading_no AS reading_count
FROM changes
WINDOW versions AS (PARTITION BY sensor_id ORDER BY reading_no)
