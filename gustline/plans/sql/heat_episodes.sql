WITH marked AS (
    SELECT *, lag(temperature) OVER series > 30
        AND timestamp <= lag(timestamp) OVER series + INTERVAL 60 SECOND AS continues
    FROM $temperature_points
    WINDOW series AS (PARTITION BY deviceId ORDER BY timestamp)
), hot AS (
    SELECT *, max(if(continues, NULL, timestamp)) OVER (PARTITION BY deviceId ORDER BY timestamp) AS started_at
    FROM marked
    WHERE temperature > 30
)
SELECT deviceId, started_at, max(timestamp) AS ended_at, count(*) AS n_points, max(temperature) AS peak_temperature
FROM hot
GROUP BY ALL
