SELECT ['device_day', 'device', 'day', 'all'][grouping(device_id, event_day) + 1] AS grain,
    device_id, event_day, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
    min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
FROM (SELECT *, event_ts::DATE AS event_day FROM sensor_readings)
GROUP BY CUBE (device_id, event_day)
