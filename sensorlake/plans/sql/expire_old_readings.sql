SELECT device_id, event_ts::DATE AS event_day,
    if(event_ts < '2025-03-08', 'summary', 'raw') AS tier, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM sensor_readings GROUP BY ALL
