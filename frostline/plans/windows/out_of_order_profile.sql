SELECT
    sensor_id,
    count(*) AS reading_count,
    count(*) FILTER (behind > 0) AS out_of_order_count,
    count(*) FILTER (behind > 1) AS beyond_one_second_count,
    max(behind) AS max_behind_seconds
FROM (
    SELECT *, max(ts) OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) - ts AS behind
    FROM ${timed_readings}
)
GROUP BY sensor_id
