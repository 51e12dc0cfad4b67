SELECT
    sensor_id,
    row_number() OVER last_five // 5 AS window_no,
    first_value(reading_id) OVER last_five AS first_reading_id,
    reading_id AS last_reading_id,
    CASE
        WHEN bool_or(isnan(temperature)) OVER last_five THEN 'NaN'::DOUBLE
        ELSE min(temperature) OVER last_five
    END AS min_temperature
FROM ${complete_readings}
WINDOW last_five AS (PARTITION BY sensor_id ORDER BY received_at, reading_id ROWS 4 PRECEDING)
QUALIFY row_number() OVER last_five % 5 = 0
