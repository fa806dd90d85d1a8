SELECT device_id, readings,
    first_value(device_id) OVER (
        PARTITION BY lower(nfc_normalize(trim(device_id, ' ' || chr(9) || chr(10) || chr(13))))
        ORDER BY readings DESC, device_id
    ) AS usual_id
FROM (SELECT device_id, count(*) AS readings FROM sensor_readings GROUP BY ALL)
QUALIFY device_id != usual_id
