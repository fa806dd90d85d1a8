SELECT * FROM sensor_readings
