WITH times AS (
    SELECT DISTINCT deviceId, timestamp FROM $weather WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY deviceId ORDER BY timestamp) AS micros
    FROM times
)
SELECT deviceId, timestamp::DATE AS date, count(*) AS n_received,
    sum(if(micros BETWEEN 4500000 AND 60000000, (micros - 1500000) // 3000000, 0))::BIGINT AS n_missed,
    n_received / (n_received + n_missed) AS completeness
FROM pauses
GROUP BY 1, 2
