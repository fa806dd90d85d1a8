SELECT DISTINCT * FROM sensor_readings
