WITH marked AS (SELECT *, ${greatest_earlier_ts} - 1 AS watermark FROM ${timed_readings})
SELECT
    sensor_id,
    window_start,
    window_start + 15 AS window_end,
    ${lowest_temperature} AS min_temperature,
    count(*) AS reading_count
FROM (SELECT *, ts - (ts + 28802) % 5 - unnest([0, 5, 10]) AS window_start FROM marked)
WHERE watermark IS NULL OR window_start + 15 > watermark
GROUP BY sensor_id, window_start
