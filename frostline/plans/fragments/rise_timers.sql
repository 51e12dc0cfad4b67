-- Walks `ticks` (sensor_id, reading_no, reading_id, clock in microseconds, temperature) one
-- reading at a time, and gives each timer that was not cancelled with the reading that set it.
WITH RECURSIVE walk(sensor_id, reading_no, previous, timer, fired) AS (
    SELECT DISTINCT
        sensor_id,
        0::BIGINT,
        0.0::DOUBLE,
        NULL::STRUCT(due BIGINT, reading_id BIGINT),
        NULL::STRUCT(due BIGINT, reading_id BIGINT)
    FROM ticks
    UNION ALL
    SELECT
        t.sensor_id,
        t.reading_no,
        t.temperature,
        CASE
            WHEN t.temperature > previous AND NOT isnan(t.temperature)
                AND coalesce(timer.due <= clock, true)
                THEN {'due': clock + 10000000, 'reading_id': t.reading_id}
            WHEN (t.temperature < previous AND NOT isnan(previous)) OR previous = 0 THEN NULL
            WHEN timer.due > clock THEN timer
        END,
        CASE WHEN timer.due <= clock THEN timer END
    FROM walk w
    JOIN ticks t ON t.sensor_id = w.sensor_id AND t.reading_no = w.reading_no + 1
)
SELECT fired.* FROM walk WHERE fired IS NOT NULL
UNION ALL
SELECT timer.* FROM walk
QUALIFY reading_no = max(reading_no) OVER (PARTITION BY sensor_id) AND timer IS NOT NULL
