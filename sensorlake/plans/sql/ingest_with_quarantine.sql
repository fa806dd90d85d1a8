-- uses: message_log, parsed_log
SELECT log_offset, payload_text, reject_reason
FROM judged JOIN decoded USING (log_offset)
WHERE reject_reason IS NOT NULL
