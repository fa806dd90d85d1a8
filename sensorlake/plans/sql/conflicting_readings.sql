SELECT device_id, event_ts, record_id, count(*) AS readings,
    count(DISTINCT (temperature, humidity)) AS variants,
    max(temperature) FILTER (isfinite(temperature))
        - min(temperature) FILTER (isfinite(temperature)) AS temperature_range,
    max(humidity) FILTER (isfinite(humidity))
        - min(humidity) FILTER (isfinite(humidity)) AS humidity_range
FROM sensor_readings
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND record_id IS NOT NULL
GROUP BY device_id, event_ts, record_id
HAVING variants > 1
