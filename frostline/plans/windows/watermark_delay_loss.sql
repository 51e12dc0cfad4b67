WITH marked AS (
    SELECT *, ts - ts % 10 + 10 AS window_end, ${greatest_earlier_ts} AS reached
    FROM ${timed_readings}
),
per_window AS (
    SELECT
        delay_seconds,
        count(*) AS readings,
        count(*) FILTER (ts < reached - delay_seconds) AS behind,
        count(*) FILTER (window_end <= reached - delay_seconds) AS dropped
    FROM (SELECT *, unnest([0, 1, 60]) AS delay_seconds FROM marked)
    GROUP BY delay_seconds, sensor_id, window_end
)
SELECT
    delay_seconds,
    coalesce(sum(readings), 0)::BIGINT AS reading_count,
    coalesce(sum(behind), 0)::BIGINT AS behind_count,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_count,
    count(*) FILTER (dropped = readings) AS lost_windows
FROM (SELECT unnest([0, 1, 60]) AS delay_seconds) LEFT JOIN per_window USING (delay_seconds)
GROUP BY delay_seconds
