WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS reading_no,
        ${last_temperature} AS last_temperature
    FROM ${measured_readings}
)
SELECT
    jump.reading_id AS jump_reading_id,
    jump.sensor_id,
    jump.temperature AS jump_temperature,
    frost.reading_id AS freeze_reading_id,
    frost.temperature AS freeze_temperature
FROM (SELECT * FROM numbered WHERE ${step} > 10) jump
ASOF JOIN (SELECT * FROM numbered WHERE temperature < 32) frost
    ON jump.sensor_id = frost.sensor_id AND jump.reading_no < frost.reading_no
WHERE frost.received_at <= jump.received_at + INTERVAL 60 SECOND
