SELECT deviceId, timestamp, max(rpm) AS rpm
FROM $turbines
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND isfinite(rpm) AND rpm >= 0
GROUP BY ALL
