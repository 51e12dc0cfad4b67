WITH spaced AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS pause FROM ${timed_readings}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY sensor_id ORDER BY ts) AS session_no
    FROM spaced
)
SELECT
    sensor_id,
    min(ts) AS session_start,
    max(ts) + 60 AS session_end,
    count(*) AS reading_count,
    ${lowest_temperature} AS min_temperature
FROM numbered
GROUP BY sensor_id, session_no
