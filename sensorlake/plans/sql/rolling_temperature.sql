-- uses: usable_readings
SELECT DISTINCT ON (device_id, event_ts) device_id, event_ts, count(*) OVER last_hour AS readings,
    avg(temperature) OVER last_hour AS avg_temperature,
    max(temperature) OVER last_hour AS max_temperature
FROM finite
WINDOW last_hour AS (PARTITION BY device_id ORDER BY event_ts RANGE INTERVAL 1 HOUR PRECEDING)
