SELECT count(*) AS readings FROM sensor_readings
