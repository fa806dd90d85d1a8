SELECT 'DEBUG POJO: ID=' || device_id || ', TS='
    || CASE WHEN epoch_us(event_ts) % 60000000 = 0 THEN strftime(event_ts, '%Y-%m-%dT%H:%M')
        WHEN epoch_us(event_ts) % 1000000 = 0 THEN strftime(event_ts, '%Y-%m-%dT%H:%M:%S')
        WHEN epoch_us(event_ts) % 1000 = 0 THEN strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%g')
        ELSE strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f') END
    || ', Temp='
    || CASE WHEN isnan(temperature) THEN 'NaN'
        ELSE if(signbit(temperature), '-', '') || if(isinf(temperature), 'Infinity',
            round(try_cast(abs(temperature)::VARCHAR AS DECIMAL(38, 20)), 1)::VARCHAR) END
    || ', RecordID=' || record_id AS debug_line
FROM sensor_readings
WHERE debug_line IS NOT NULL
