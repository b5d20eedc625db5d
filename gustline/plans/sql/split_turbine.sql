SELECT date, timestamp, deviceId, rpm, angle FROM $kafka WHERE temperature IS NULL
