SELECT deviceId, count(*) AS n, min(device_latency_ms) AS min_ms, avg(device_latency_ms) AS avg_ms,
    max(device_latency_ms) AS max_ms, avg((device_latency_ms BETWEEN -1000 AND 1000)::INT) AS within_1s
FROM $kafka
WHERE device_latency_ms IS NOT NULL
GROUP BY ALL
