-- uses: message_log, parsed_log
SELECT hour_start, len(lags) AS readings, ahead,
    lags[(len(lags) + 1) // 2] AS median_lag_us,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_us,
    lags[-1] AS max_lag_us
FROM (
    SELECT date_trunc('hour', logged_at) AS hour_start,
        count(*) FILTER (logged_at < event_ts) AS ahead,
        list_sort(list(epoch_us(logged_at) - epoch_us(event_ts))) AS lags
    FROM accepted GROUP BY ALL
)
