WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS number
    FROM ${complete_readings}
), states AS (
    SELECT DISTINCT sensor_id, 0::BIGINT AS number, NULL::DOUBLE AS level, 0::BIGINT AS reading_count
    FROM numbered
    UNION ALL
    SELECT
        sensor_id,
        number,
        CASE WHEN stays THEN level WHEN isfinite(temperature) THEN temperature END,
        if(stays, reading_count + 1, isfinite(temperature)::BIGINT)
    FROM (
        SELECT later.*, level, reading_count, abs(temperature - level) <= 10 AS stays
        FROM states JOIN numbered AS later
            ON later.sensor_id = states.sensor_id AND later.number = states.number + 1
    )
), steps AS (
    SELECT *, lag(level) OVER in_order AS old_level, lag(reading_count) OVER in_order AS old_count
    FROM states JOIN numbered USING (sensor_id, number)
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY number)
)
SELECT reading_id, 'open' AS event, sensor_id, level, reading_count FROM steps WHERE reading_count = 1
UNION ALL
SELECT reading_id, 'close', sensor_id, old_level, old_count
FROM steps
WHERE reading_count <= 1 AND old_count > 0
