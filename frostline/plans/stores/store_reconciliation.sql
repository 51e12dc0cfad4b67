SELECT
    coalesce(sensor, h.sensor_id) AS sensor_id,
    count(sensor) AS table_rows,
    h.temperature AS hash_text,
    CASE
        WHEN h.temperature IS NULL THEN 'table_only'
        WHEN count(sensor) = 0 THEN 'hash_only'
        WHEN NOT regexp_full_match(h.temperature, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'unreadable'
        WHEN bool_and(temp = try_cast(h.temperature AS DOUBLE)) THEN 'equal'
        ELSE 'different'
    END AS status
FROM temperatures FULL JOIN sensor_temperature h ON sensor = h.sensor_id
GROUP BY coalesce(sensor, h.sensor_id), h.temperature
