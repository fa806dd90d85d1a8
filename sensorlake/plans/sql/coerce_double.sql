-- uses: message_log, parsed_log
SELECT log_offset, temperature, humidity FROM judged SEMI JOIN objects USING (log_offset)
