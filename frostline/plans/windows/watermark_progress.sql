WITH marked AS (
    SELECT *, coalesce(ts > ${greatest_earlier_ts}, true) AS leads FROM ${timed_readings}
),
minutes AS (
    SELECT
        minute_start,
        count(*) AS reading_count,
        max(max(ts)) OVER (ORDER BY minute_start) - 1 AS watermark
    FROM (SELECT *, date_trunc('minute', received_at) AS minute_start FROM marked)
    GROUP BY minute_start
)
SELECT
    minutes.*,
    sensor_id AS leader_sensor_id,
    epoch(minute_start)::BIGINT + 60 - watermark AS lag_seconds
FROM minutes JOIN marked ON leads AND ts = watermark + 1
