-- uses: message_log, parsed_log
SELECT device_id, event_ts, temperature, humidity, record_id, 2 * count(*) AS copies
FROM accepted GROUP BY ALL
