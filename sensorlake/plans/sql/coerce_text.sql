-- uses: message_log, parsed_log
SELECT log_offset, text AS device_id FROM members WHERE name = 'device_id'
