WITH messages AS (SELECT * FROM $kafka),
stations AS (SELECT * FROM messages WHERE isfinite(temperature) AND starts_with(deviceId, 'WeatherCapture'))
SELECT a.partition_id, a.msg_offset, a.sender, a.deviceId, count(w.temperature) AS n_weather,
    max(w.temperature) AS max_temperature, max_temperature > 30 AS confirmed
FROM messages a
LEFT JOIN stations w ON w.sender = a.sender
    AND w.logged_at BETWEEN a.logged_at - INTERVAL 3 SECOND AND a.logged_at + INTERVAL 3 SECOND
WHERE a.equipmentAlert
GROUP BY 1, 2, 3, 4
