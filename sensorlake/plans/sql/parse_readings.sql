-- uses: message_log, parsed_log
SELECT log_offset, accepted.device_id, accepted.event_ts, accepted.temperature, accepted.humidity,
    accepted.record_id, judged.reject_reason
FROM judged LEFT JOIN accepted USING (log_offset)
