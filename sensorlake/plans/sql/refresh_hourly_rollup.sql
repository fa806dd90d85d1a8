-- uses: message_log, parsed_log
SELECT device_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
    avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, bool_or(is_new) AS refreshed
FROM (
    SELECT device_id, event_ts, temperature, false AS is_new FROM sensor_readings
    UNION ALL
    SELECT device_id, event_ts, temperature, true FROM accepted
)
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(temperature)
GROUP BY ALL
