-- uses: usable_readings
WITH segments AS (
    SELECT *, lead(event_ts) OVER in_order AS next_ts, lead(temperature) OVER in_order AS next_value
    FROM points WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts)
),
candidates AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTES, event_ts) + to_minutes(15 * unnest(range(9))) AS grid_ts
    FROM segments
)
SELECT device_id, grid_ts,
    if(grid_ts = event_ts, temperature, temperature + (next_value - temperature)
        * (epoch_us(grid_ts) - epoch_us(event_ts)) / (epoch_us(next_ts) - epoch_us(event_ts))
    ) AS temperature,
    grid_ts != event_ts AS interpolated
FROM candidates
WHERE grid_ts = event_ts
    OR (grid_ts > event_ts AND grid_ts < next_ts AND next_ts <= event_ts + INTERVAL 2 HOURS)
