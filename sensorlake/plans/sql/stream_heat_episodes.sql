-- uses: message_log, parsed_log
WITH latched AS (
    SELECT *, coalesce(last_value(
            CASE WHEN temperature > 30 THEN true WHEN temperature < 28 THEN false END IGNORE NULLS
        ) OVER (PARTITION BY device_id ORDER BY log_offset), false) AS is_open
    FROM accepted WHERE isfinite(temperature)
),
switched AS (
    SELECT *, lag(is_open, 1, false) OVER (PARTITION BY device_id ORDER BY log_offset) AS was_open
    FROM latched
),
assigned AS (
    SELECT *, max(log_offset) FILTER (is_open AND NOT was_open)
        OVER (PARTITION BY device_id ORDER BY log_offset) AS open_offset
    FROM switched WHERE is_open OR was_open
)
SELECT device_id, open_offset, max(event_ts) FILTER (NOT was_open) AS opened_ts,
    max(event_ts) FILTER (NOT is_open) AS closed_ts, count(*) FILTER (is_open) AS readings,
    max(temperature) FILTER (is_open) AS peak_temperature
FROM assigned GROUP BY ALL
