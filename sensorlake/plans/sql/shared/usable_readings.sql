attributable AS (
    SELECT * FROM sensor_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
),
finite AS (SELECT * FROM attributable WHERE isfinite(temperature)),
plausible AS (SELECT * FROM attributable WHERE temperature BETWEEN 15 AND 35),
points AS (SELECT device_id, event_ts, max(temperature) AS temperature FROM finite GROUP BY ALL),
daily_means AS (
    SELECT device_id, event_ts::DATE AS event_day, avg(temperature) AS mean
    FROM plausible GROUP BY ALL HAVING count(*) >= 10
)
