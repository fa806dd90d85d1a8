-- uses: usable_readings
WITH holds AS (
    SELECT *, least(lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts),
        event_ts + INTERVAL 1 HOUR) AS end_ts
    FROM points
),
parts AS (
    SELECT *, epoch_us(least(end_ts, event_day + INTERVAL 1 DAY))
        - epoch_us(greatest(event_ts, event_day::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([event_ts::DATE, event_ts::DATE + 1]) AS event_day FROM holds)
)
SELECT device_id, event_day, sum(held)::BIGINT AS covered_us,
    sum(held * temperature) / sum(held) AS avg_temperature
FROM parts WHERE held > 0 GROUP BY ALL
