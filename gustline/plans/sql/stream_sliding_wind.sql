WITH windowed AS (
    SELECT deviceId, windspeed, date_trunc('minute', timestamp) - to_minutes(unnest(range(10))) AS window_start
    FROM $weather
    WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND isfinite(windspeed) AND windspeed >= 0
)
SELECT deviceId, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS n, avg(windspeed) AS avg_windspeed, max(windspeed) AS gust
FROM windowed
GROUP BY 1, 2
