SELECT deviceId, timestamp, rpm, angle, score FROM $anomaly_scores WHERE anomalous
