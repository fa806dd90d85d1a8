-- uses: message_log, parsed_log
WITH appended AS (
    SELECT * FROM sensor_readings
    UNION ALL
    SELECT device_id, event_ts, temperature, humidity, record_id FROM accepted
)
SELECT table_version, device_id, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM (
    SELECT 1 AS table_version, * FROM sensor_readings
    UNION ALL SELECT 2, * FROM appended
    UNION ALL SELECT DISTINCT 3, * FROM appended
)
GROUP BY ALL
