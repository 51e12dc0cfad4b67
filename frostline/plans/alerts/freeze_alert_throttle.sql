WITH RECURSIVE freezing AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS reading_no,
        1 + count(*) OVER (
            PARTITION BY sensor_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 59999999 FOLLOWING
        ) AS first_after_wait
    FROM ${complete_readings}
    WHERE temperature < 32
),
sent AS (
    SELECT *, 0::BIGINT AS held_back FROM freezing WHERE reading_no = 1
    UNION ALL
    SELECT f.*, f.reading_no - s.reading_no - 1
    FROM sent s JOIN freezing f ON f.sensor_id = s.sensor_id AND f.reading_no = s.first_after_wait
)
SELECT
    reading_id,
    sensor_id,
    received_at AS sent_at,
    'freezing alert for ' || sensor_id AS message,
    held_back
FROM sent
