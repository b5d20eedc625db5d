WITH marked AS (
    SELECT deviceId, timestamp,
        timestamp <= lag(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp) + INTERVAL 60 SECOND AS continues
    FROM $hub
    WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
), assigned AS (
    SELECT *, max(if(continues, NULL, timestamp)) OVER (PARTITION BY deviceId ORDER BY timestamp) AS started_at
    FROM marked
)
SELECT deviceId, started_at, max(timestamp) AS ended_at, count(*) AS n FROM assigned GROUP BY 1, 2
