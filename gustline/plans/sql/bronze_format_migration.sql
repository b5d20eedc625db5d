SELECT 'weather_raw' AS target, 'orc' AS format, date, timestamp, deviceId,
    temperature, humidity, windspeed, winddirection
FROM (FROM $weather UNION ALL BY NAME FROM $hub WHERE temperature IS NOT NULL)
UNION ALL BY NAME
SELECT 'turbine_raw' AS target, 'orc' AS format, date, timestamp, deviceId, rpm, angle
FROM (FROM $turbines UNION ALL BY NAME FROM $hub WHERE temperature IS NULL)
