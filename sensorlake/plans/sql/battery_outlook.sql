-- uses: message_log, parsed_log
WITH hours AS (
    SELECT device_id, date_trunc('hour', logged_at) AS hour_start,
        arg_max(battery, log_offset) AS level
    FROM accepted WHERE battery BETWEEN 0 AND 100 GROUP BY ALL
),
marked AS (
    SELECT *, level > lag(level) OVER (PARTITION BY device_id ORDER BY hour_start) + 10 AS swapped
    FROM hours
),
since_last_swap AS (
    SELECT *, count(*) FILTER (swapped) OVER device AS swaps,
        max(hour_start) FILTER (swapped IS NOT false) OVER device AS since
    FROM marked WINDOW device AS (PARTITION BY device_id) QUALIFY hour_start >= since
)
SELECT device_id, max(hour_start) AS last_hour, arg_max(level, hour_start) AS battery, swaps,
    CASE WHEN count(*) > 1 THEN -regr_slope(level, epoch(hour_start - since) / 86400) END
        AS drain_per_day,
    CASE WHEN drain_per_day > 1e-9 THEN battery / drain_per_day END AS days_left
FROM since_last_swap GROUP BY device_id, swaps
