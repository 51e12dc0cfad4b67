SELECT
    sensor_id,
    window_end - 10 AS window_start,
    window_end,
    ${lowest_temperature} AS min_temperature,
    count(*) AS reading_count
FROM (
    SELECT
        *,
        ts - ts % 10 + 10 AS window_end,
        ${greatest_earlier_ts} - 1 AS watermark,
        max(ts) OVER () - 1 AS final_watermark
    FROM ${timed_readings}
)
WHERE (watermark IS NULL OR window_end > watermark) AND window_end <= final_watermark
GROUP BY sensor_id, window_end
