-- uses: message_log, parsed_log
SELECT device_id, count(*) AS readings, count(*) - count(measured_temperature) AS coerced,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_stored,
    avg(measured_temperature) FILTER (isfinite(temperature)) AS avg_measured
FROM accepted GROUP BY ALL
