-- uses: message_log, parsed_log
SELECT log_offset, device_id, event_ts, temperature, humidity, record_id
FROM accepted
QUALIFY row_number() OVER (PARTITION BY device_id, event_ts, record_id ORDER BY log_offset) = 1
