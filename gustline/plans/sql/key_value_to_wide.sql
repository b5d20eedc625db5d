SELECT deviceId, timestamp,
    max(number) FILTER (key = 'temperature') AS temperature,
    max(number) FILTER (key = 'humidity') AS humidity,
    max(number) FILTER (key = 'windspeed') AS windspeed,
    max(value) FILTER (key = 'winddirection') AS winddirection,
    max(number) FILTER (key = 'rpm') AS rpm,
    max(number) FILTER (key = 'angle') AS angle
FROM $signals
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
    AND key IN ('temperature', 'humidity', 'windspeed', 'winddirection', 'rpm', 'angle')
GROUP BY ALL
