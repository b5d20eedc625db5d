SELECT date, deviceId, timestamp, temperature, humidity, windspeed, winddirection
FROM $kafka
WHERE temperature IS NOT NULL
