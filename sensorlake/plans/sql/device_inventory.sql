-- uses: message_log, parsed_log
SELECT device_id, coalesce(stored, 0) AS stored_readings, coalesce(logged, 0) AS logged_readings,
    last_arrival,
    CASE WHEN stored IS NULL THEN 'new' WHEN logged IS NULL THEN 'gone' ELSE 'active' END AS status
FROM (SELECT device_id, count(*) AS stored FROM sensor_readings GROUP BY ALL)
FULL JOIN (
    SELECT device_id, count(*) AS logged, max(logged_at) AS last_arrival FROM accepted GROUP BY ALL
) USING (device_id)
WHERE device_id IS NOT NULL
