SELECT * FROM (VALUES
    (1, 'device_id', 'string'),
    (2, 'event_ts', 'timestamp_ntz'),
    (3, 'temperature', 'double'),
    (4, 'humidity', 'double'),
    (5, 'record_id', 'bigint')
) AS described(ordinal, column_name, data_type)
