-- uses: usable_readings
SELECT device_id, time_bucket(INTERVAL 6 HOURS, event_ts) AS bucket_start,
    min(event_ts) AS first_ts,
    first(temperature ORDER BY event_ts, temperature) AS first_temperature,
    max(event_ts) AS last_ts, last(temperature ORDER BY event_ts, temperature) AS last_temperature,
    first(event_ts ORDER BY temperature, event_ts) AS min_ts, min(temperature) AS min_temperature,
    first(event_ts ORDER BY temperature DESC, event_ts) AS max_ts,
    max(temperature) AS max_temperature
FROM finite GROUP BY ALL
