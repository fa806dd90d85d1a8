-- uses: message_log, parsed_log
SELECT device_id, count(*) AS readings, count(*) FILTER (lateness > 0) AS out_of_order,
    count(*) FILTER (lateness > 3600000000) AS over_one_hour, max(lateness) AS max_lateness_us
FROM (
    SELECT device_id, max(epoch_us(event_ts)) OVER (PARTITION BY device_id ORDER BY log_offset)
        - epoch_us(event_ts) AS lateness
    FROM accepted
)
GROUP BY ALL
