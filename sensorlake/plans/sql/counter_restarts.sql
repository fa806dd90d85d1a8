-- uses: usable_readings
SELECT *, lag(event_ts) OVER in_order AS previous_ts,
    lag(record_id) OVER in_order AS previous_record_id
FROM (SELECT DISTINCT device_id, event_ts, record_id FROM attributable WHERE record_id IS NOT NULL)
WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, record_id)
QUALIFY record_id < previous_record_id
