SELECT
    sensor_id,
    row_number() OVER last_fifteen // 5 AS window_no,
    reading_id AS last_reading_id,
    count(*) OVER last_fifteen AS reading_count,
    CASE
        WHEN bool_or(isnan(temperature)) OVER last_fifteen THEN 'NaN'::DOUBLE
        ELSE min(temperature) OVER last_fifteen
    END AS min_temperature
FROM ${complete_readings}
WINDOW last_fifteen AS (PARTITION BY sensor_id ORDER BY received_at, reading_id ROWS 14 PRECEDING)
QUALIFY row_number() OVER last_fifteen % 5 = 0
