-- uses: message_log, parsed_log
SELECT log_offset, as_timestamp AS event_ts FROM typed WHERE name = 'timestamp'
