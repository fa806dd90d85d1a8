-- uses: usable_readings
SELECT device_id, event_ts::DATE AS event_day, count(*) AS readings,
    avg(dew_point) AS avg_dew_point, max(dew_point) AS max_dew_point,
    min(temperature - dew_point) AS min_margin,
    (count(DISTINCT hour(event_ts)) FILTER (dew_point >= 20))::INTEGER AS muggy_hours
FROM (
    SELECT *, ln(humidity / 100) + 17.625 * temperature / (243.04 + temperature) AS vapour,
        243.04 * vapour / (17.625 - vapour) AS dew_point
    FROM (
        SELECT * FROM attributable
        WHERE temperature BETWEEN -60 AND 125 AND temperature != 0 AND humidity > 0 AND humidity <= 100
    )
)
GROUP BY ALL
