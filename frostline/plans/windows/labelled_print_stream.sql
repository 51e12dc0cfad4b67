WITH marked AS (
    SELECT *, ${greatest_earlier_ts} - 1 AS watermark
    FROM (SELECT *, ${temperature_text} AS text FROM ${timed_readings})
), printed AS (
    SELECT 'input data' AS label, ${record_text} AS content FROM ${timed_readings}
    UNION ALL
    SELECT
        'min temp',
        '(' || sensor_id || ',' || first(text ORDER BY text != 'NaN', temperature, text) || ')'
    FROM (SELECT *, ts - ts % 5 - unnest([0, 5, 10]) AS window_start FROM marked)
    WHERE watermark IS NULL OR window_start + 15 > watermark
    GROUP BY sensor_id, window_start
)
SELECT label, label || '> ' || content AS line FROM printed
