-- uses: message_log, parsed_log
SELECT *, NULL::DOUBLE AS battery FROM sensor_readings
UNION ALL
SELECT device_id, event_ts, temperature, humidity, record_id, battery FROM accepted
