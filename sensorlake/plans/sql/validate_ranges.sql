SELECT *, concat_ws(',',
    if(regexp_full_match(device_id, 'sensor_[0-9]+'), NULL, 'device_id'),
    if(event_ts IS NOT NULL, NULL, 'event_ts'),
    if(temperature BETWEEN 15 AND 35, NULL, 'temperature'),
    if(humidity BETWEEN 40 AND 80, NULL, 'humidity'),
    if(record_id >= 0, NULL, 'record_id')) AS failed
FROM sensor_readings
WHERE failed != ''
