SELECT *, readings / sum(readings) OVER () AS share
FROM (
    SELECT len(list_filter(range(15, 36), lambda edge: temperature >= edge))::INT - 1
            AS temperature_bin,
        len(list_filter(range(40, 81, 5), lambda edge: humidity >= edge))::INT - 1 AS humidity_bin,
        count(*) AS readings
    FROM sensor_readings WHERE isfinite(temperature) AND isfinite(humidity) GROUP BY 1, 2
)
