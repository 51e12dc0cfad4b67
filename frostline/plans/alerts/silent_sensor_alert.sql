SELECT
    reading_id AS last_reading_id,
    sensor_id,
    temperature AS last_temperature,
    received_at + INTERVAL 300 SECOND AS alert_at
FROM ${complete_readings}
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY received_at, reading_id)
QUALIFY alert_at <= coalesce(lead(received_at) OVER in_order, max(received_at) OVER ())
