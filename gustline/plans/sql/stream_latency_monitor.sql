SELECT date_trunc('minute', logged_at) AS minute_start, count(*) AS n, count(device_latency_ms) AS n_measured,
    count(*) FILTER (device_latency_ms > 1000) AS n_slow,
    max(device_latency_ms) AS max_device_latency_ms, max(ingest_latency_ms) AS max_ingest_latency_ms
FROM $kafka
GROUP BY 1
