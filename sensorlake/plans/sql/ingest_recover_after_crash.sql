-- uses: message_log, parsed_log
SELECT device_id, count(*) AS readings, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM accepted GROUP BY ALL
