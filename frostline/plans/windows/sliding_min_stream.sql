WITH marked AS (
    SELECT *, ${greatest_earlier_ts} - 1 AS watermark
    FROM (SELECT *, line_id AS reading_id FROM ${line_readings})
    WHERE ts BETWEEN 0 AND 4294967295
)
SELECT
    sensor_id,
    window_start,
    window_start + 15 AS window_end,
    ${lowest_temperature} AS min_temperature
FROM (SELECT *, ts - ts % 5 - unnest([0, 5, 10]) AS window_start FROM marked)
WHERE watermark IS NULL OR window_start + 15 > watermark
GROUP BY sensor_id, window_start
