-- uses: message_log, parsed_log
SELECT CASE WHEN delay <= 1e6 THEN 'second' WHEN delay <= 60e6 THEN 'minute'
        WHEN delay <= 3600e6 THEN 'hour' WHEN delay <= 86400e6 THEN 'day'
        ELSE 'longer' END AS "within",
    count(*) AS readings, CAST(sum(copies - 1) AS BIGINT) AS repeats, max(delay) AS max_delay_us
FROM (
    SELECT count(*) AS copies, epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS delay
    FROM accepted GROUP BY device_id, event_ts, record_id HAVING count(*) > 1
)
GROUP BY ALL
