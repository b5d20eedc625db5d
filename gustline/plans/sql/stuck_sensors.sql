WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp)
        - row_number() OVER (PARTITION BY deviceId, rpm ORDER BY timestamp) AS run
    FROM $rpm_points
)
SELECT deviceId, min(timestamp) AS started_at, max(timestamp) AS ended_at, rpm, count(*) AS n_points
FROM numbered
WHERE rpm > 0
GROUP BY deviceId, rpm, run
HAVING n_points >= 5
