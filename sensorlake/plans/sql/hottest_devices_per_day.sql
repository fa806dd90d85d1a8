-- uses: usable_readings
SELECT event_ts::DATE AS event_day,
    (row_number() OVER (
        PARTITION BY event_ts::DATE ORDER BY temperature DESC, event_ts, device_id))::INT AS place,
    device_id, temperature AS peak_temperature, event_ts AS peak_ts
FROM (
    SELECT * FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_ts::DATE ORDER BY temperature DESC, event_ts) = 1
)
QUALIFY place <= 10
