SELECT 'device_id' AS column_name, count(*) AS row_count, count(*) - count(device_id) AS null_count,
    count(DISTINCT device_id) AS distinct_count,
    count(*) FILTER (device_id IN ('null', '')) AS default_count, 0::BIGINT AS non_finite_count
FROM sensor_readings
UNION ALL
SELECT 'event_ts', count(*), count(*) - count(event_ts), count(DISTINCT event_ts), 0, 0
FROM sensor_readings
UNION ALL
SELECT 'temperature', count(*), count(*) - count(temperature), count(DISTINCT temperature),
    count(*) FILTER (temperature = 0), count(*) FILTER (NOT isfinite(temperature))
FROM sensor_readings
UNION ALL
SELECT 'humidity', count(*), count(*) - count(humidity), count(DISTINCT humidity),
    count(*) FILTER (humidity = 0), count(*) FILTER (NOT isfinite(humidity))
FROM sensor_readings
UNION ALL
SELECT 'record_id', count(*), count(*) - count(record_id), count(DISTINCT record_id),
    count(*) FILTER (record_id = 0), 0
FROM sensor_readings
