-- uses: message_log, parsed_log
SELECT log_offset, device_id, event_ts, temperature, (temperature - mean) / deviation AS z_score
FROM accepted JOIN (
    SELECT device_id, avg(temperature) AS mean, stddev_samp(temperature) AS deviation
    FROM sensor_readings WHERE temperature BETWEEN 15 AND 35
    GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1
) USING (device_id)
WHERE isfinite(temperature) AND abs(z_score) > 3
