-- uses: message_log, parsed_log
SELECT device_id, event_ts, temperature, humidity, record_id, log_offset
FROM accepted
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, log_offset DESC) = 1
