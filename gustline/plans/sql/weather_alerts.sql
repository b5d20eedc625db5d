SELECT deviceId, timestamp, temperature, coalesce(temperature > 30 AND NOT isnan(temperature), false) AS weatherAlert
FROM $weather
