WITH marked AS (
    SELECT *, coalesce(ts - ts % 10 + 10 <= ${greatest_earlier_ts} - 1, false) AS is_dropped
    FROM ${timed_readings}
    WHERE isfinite(temperature)
)
SELECT
    sensor_id,
    ts - ts % 10 AS window_start,
    min(temperature) FILTER (NOT is_dropped) AS streamed_min,
    min(temperature) AS corrected_min,
    count(*) FILTER (is_dropped) AS dropped_count
FROM marked
GROUP BY sensor_id, window_start
HAVING streamed_min IS NULL OR streamed_min > corrected_min
