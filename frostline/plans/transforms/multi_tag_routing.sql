SELECT
    reading_id,
    sensor_id,
    ts,
    temperature,
    concat_ws(
        ',',
        if(temperature < 32, 'freezing', NULL),
        if(temperature > 30 AND NOT isnan(temperature), 'high', 'low'),
        if(starts_with(sensor_id, 'sensor_1'), 'watched', NULL)
    ) AS tags
FROM ${complete_readings}
WHERE temperature < 32 OR starts_with(sensor_id, 'sensor_1')
