WITH decisions AS (
    SELECT * FROM reading_corrections
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND record_id IS NOT NULL
        AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_ts, record_id ORDER BY issued_at DESC, correction_id DESC) = 1
),
signed AS (
    SELECT *, -1 AS gained
    FROM sensor_readings SEMI JOIN decisions USING (device_id, event_ts, record_id)
    UNION ALL BY NAME
    SELECT device_id, event_ts, temperature, humidity, record_id, 1 AS gained
    FROM decisions WHERE change_type = 'upsert'
)
SELECT if(sum(gained) > 0, 'insert', 'delete') AS change,
    device_id, event_ts, temperature, humidity, record_id, abs(sum(gained))::BIGINT AS copies
FROM signed
GROUP BY device_id, event_ts, temperature, humidity, record_id
HAVING sum(gained) != 0
