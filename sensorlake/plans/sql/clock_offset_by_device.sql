-- uses: message_log, parsed_log
SELECT device_id, count(*) AS readings, min(lag) AS min_lag_us,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_us,
    CASE WHEN median_lag_us < -60e6 THEN 'ahead'
        WHEN min_lag_us > 60e6 THEN 'behind' ELSE 'right' END AS clock
FROM (SELECT device_id, epoch_us(logged_at) - epoch_us(event_ts) AS lag FROM accepted)
GROUP BY device_id
