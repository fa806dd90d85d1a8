-- uses: message_log, parsed_log
WITH lagged AS (
    SELECT *, epoch_us(logged_at) - epoch_us(event_ts) AS lag, abs(lag) > 30 * 86400e6 AS is_wrong
    FROM accepted
),
usual AS (
    SELECT device_id, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS usual_lag
    FROM lagged WHERE NOT is_wrong GROUP BY device_id
)
SELECT log_offset, device_id, event_ts, temperature, humidity, record_id,
    logged_at - to_microseconds(coalesce(usual_lag, 0)) AS estimated_ts
FROM lagged LEFT JOIN usual USING (device_id)
WHERE is_wrong
