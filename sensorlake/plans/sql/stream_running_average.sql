-- uses: message_log, parsed_log
SELECT device_id, count(*) AS readings, avg(temperature) AS avg_temperature
FROM accepted GROUP BY ALL
