-- uses: usable_readings
SELECT device_id, date_trunc('hour', event_ts) - to_hours(back) AS window_start,
    count(*) AS readings, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM finite)
GROUP BY ALL
