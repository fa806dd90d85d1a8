-- uses: shaped_samples
SELECT device_id, count(*) AS readings, avg(temperature) AS avg_temperature FROM shaped GROUP BY ALL
