-- uses: message_log, parsed_log
SELECT reject_reason, count(*) AS messages,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM judged WHERE reject_reason IS NOT NULL GROUP BY ALL
