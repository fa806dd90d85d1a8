-- uses: message_log, parsed_log
SELECT event_ts::DATE AS event_day, count(*) FILTER (old) AS rows_before, count(*) AS rows_after
FROM (
    SELECT event_ts, true AS old FROM sensor_readings
    UNION ALL
    SELECT event_ts, false FROM accepted
)
GROUP BY ALL
