-- uses: usable_readings
SELECT device_id, day_count, if(abs(slope) < 1e-9, 0, slope) AS drift_per_day
FROM (
    SELECT device_id, count(DISTINCT earlier.event_day) + 1 AS day_count,
        median((later.mean - earlier.mean) / (later.event_day - earlier.event_day)) AS slope
    FROM daily_means AS earlier JOIN daily_means AS later USING (device_id)
    WHERE earlier.event_day < later.event_day
    GROUP BY ALL
)
WHERE day_count >= 3
