WITH readings AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start,
        count(winddirection) OVER (PARTITION BY deviceId, hour_start, winddirection) AS votes
    FROM $weather
    WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
)
SELECT deviceId, hour_start, count(*) AS n,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
    count(*) FILTER (isfinite(temperature) AND temperature > 30) AS n_alerts,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
    avg(windspeed) FILTER (isfinite(windspeed) AND windspeed >= 0) AS avg_windspeed,
    first(winddirection ORDER BY votes DESC, winddirection) AS prevailing_direction
FROM readings
GROUP BY ALL
