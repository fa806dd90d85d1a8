WITH decisions AS (
    SELECT * FROM reading_corrections
    WHERE change_type IN ('upsert', 'delete')
        AND device_id IS NOT NULL AND event_ts IS NOT NULL AND record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_ts, record_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM sensor_readings ANTI JOIN decisions USING (device_id, event_ts, record_id)
UNION ALL
SELECT device_id, event_ts, temperature, humidity, record_id
FROM decisions WHERE change_type = 'upsert'
