WITH typed AS (
    SELECT
        doc_id,
        sensor_id,
        list_transform(
            [regexp_replace(ts, padding, '', 'g')], lambda digits: ${long_value}
        )[1] AS ts,
        list_transform(
            [regexp_replace(temperature, padding, '', 'g')], lambda digits: ${double_value}
        )[1] AS temperature
    FROM (SELECT *, '^[\x00-\x20]+|[\x00-\x20]+$' AS padding FROM sensor_documents)
)
SELECT min(doc_id) AS doc_id, sensor_id, ts, temperature, count(*) AS copies
FROM typed
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, ts, temperature
