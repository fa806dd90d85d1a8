-- uses: usable_readings
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)
        + INTERVAL 1 HOUR AS after_gap
    FROM attributable
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_id ORDER BY event_ts) AS number
    FROM marked
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS last_ts, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM numbered GROUP BY device_id, number
