SELECT deviceId, timestamp, max(temperature) AS temperature
FROM $weather
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND isfinite(temperature)
GROUP BY ALL
