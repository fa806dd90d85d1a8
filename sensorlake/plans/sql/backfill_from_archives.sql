-- uses: archive_log, parsed_log
SELECT device_id, event_ts, temperature, humidity, record_id FROM accepted
