-- uses: message_log, parsed_log
SELECT * FROM sensor_readings
UNION ALL
SELECT device_id, event_ts, temperature, humidity, record_id
FROM accepted ANTI JOIN sensor_readings USING (device_id, event_ts, record_id)
QUALIFY row_number() OVER (PARTITION BY device_id, event_ts, record_id ORDER BY log_offset) = 1
