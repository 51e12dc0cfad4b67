SELECT
    sensor_id,
    count(*) AS archived_rows,
    count(*) FILTER (temperature < 32) AS alert_rows,
    last(reading_id ORDER BY received_at, reading_id) AS latest_reading_id,
    last(temperature ORDER BY received_at, reading_id) AS latest_temperature
FROM ${complete_readings}
GROUP BY sensor_id
