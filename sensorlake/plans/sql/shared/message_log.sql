log AS (SELECT * FROM sensor_messages)
