-- uses: usable_readings
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, temperature,
    count(*) AS points
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY device_id, temperature ORDER BY event_ts) AS run
    FROM points
)
GROUP BY device_id, temperature, run HAVING count(*) >= 5
