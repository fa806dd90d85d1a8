-- uses: message_log, parsed_log
SELECT device_id, event_ts, record_id, log_copies, coalesce(held, 0) AS table_copies,
    CASE WHEN held IS NULL THEN 'missing' WHEN held < log_copies THEN 'fewer'
        WHEN held = log_copies THEN 'equal' ELSE 'more' END AS status
FROM (SELECT device_id, event_ts, record_id, count(*) AS log_copies FROM accepted GROUP BY ALL)
LEFT JOIN (
    SELECT device_id, event_ts, record_id, count(*) AS held FROM sensor_readings GROUP BY ALL
)
    USING (device_id, event_ts, record_id)
