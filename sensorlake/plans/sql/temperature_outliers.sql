-- uses: usable_readings
WITH centred AS (
    SELECT *, temperature - median(temperature) OVER (PARTITION BY device_id) AS excess FROM finite
)
SELECT device_id, event_ts, temperature, record_id,
    0.6745 * excess / nullif(median(abs(excess)) OVER (PARTITION BY device_id), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
