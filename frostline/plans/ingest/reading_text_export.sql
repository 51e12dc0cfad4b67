SELECT
    received_at::DATE AS arrival_day,
    sensor_id || ', ' || ts || ', ' || ${temperature_text} AS line
FROM ${complete_readings}
WHERE NOT regexp_matches(sensor_id, '[,\r\n]|^[\x00-\x20]|[\x00-\x20]$')
