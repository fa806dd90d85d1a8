SELECT device_id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY device_id
