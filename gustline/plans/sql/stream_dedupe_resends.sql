SELECT DISTINCT ON (sender, payload)
    sender, timestamp, deviceId, temperature, humidity, windspeed, winddirection, rpm, angle
FROM $hub
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
