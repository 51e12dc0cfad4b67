WITH marked AS (SELECT *, ${greatest_earlier_ts} - 1 AS watermark FROM ${timed_readings})
SELECT reading_id, sensor_id, ts, watermark, count(*)::INTEGER AS missed_windows
FROM (SELECT *, ts - ts % 5 + unnest([5, 10, 15]) AS window_end FROM marked)
WHERE window_end <= watermark
GROUP BY reading_id, sensor_id, ts, watermark
