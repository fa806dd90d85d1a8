-- uses: message_log, parsed_log
SELECT log_offset, as_long AS record_id FROM typed WHERE name = 'record_id'
