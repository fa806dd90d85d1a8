-- uses: message_log, parsed_log
SELECT tier, device_id, event_ts::DATE AS event_day, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM (
    SELECT DISTINCT if(event_ts < '2025-03-15', 'summary', 'raw') AS tier,
        device_id, event_ts, temperature, humidity, record_id
    FROM accepted WHERE logged_at < '2025-03-17'
    UNION ALL
    SELECT 'raw', device_id, event_ts, temperature, humidity, record_id
    FROM accepted WHERE logged_at >= '2025-03-17'
)
GROUP BY ALL
