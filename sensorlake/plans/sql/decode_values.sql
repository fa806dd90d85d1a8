-- uses: message_log, parsed_log
SELECT log_offset, payload_text, was_valid FROM decoded
