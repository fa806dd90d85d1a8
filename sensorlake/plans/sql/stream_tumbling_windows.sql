-- uses: message_log, parsed_log
SELECT device_id, date_trunc('hour', event_ts) AS window_start, count(*) AS readings,
    avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(humidity) AS avg_humidity
FROM accepted WHERE isfinite(temperature) AND isfinite(humidity) GROUP BY ALL
