-- uses: shaped_samples
SELECT '{"device_id": "' || device_id
    || '", "timestamp": "' || replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    || '", "temperature": ' || temperature || ', "humidity": ' || humidity
    || ', "record_id": ' || record_id || '}' AS message
FROM shaped
