-- uses: message_log, parsed_log
SELECT window_start, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    avg(temperature) FILTER (NOT is_late AND isfinite(temperature)) AS avg_temperature
FROM (
    SELECT temperature, time_bucket(INTERVAL 5 MINUTES, event_ts) AS window_start,
        logged_at > window_start + INTERVAL 15 MINUTES AS is_late
    FROM accepted
)
GROUP BY ALL
