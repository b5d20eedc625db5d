SELECT deviceId, key, timestamp, value
FROM $signals
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deviceId, key ORDER BY timestamp DESC, value DESC) = 1
