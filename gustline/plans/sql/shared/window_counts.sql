SELECT deviceId, time_bucket(INTERVAL 10 SECOND, timestamp) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n
FROM $turbines
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
