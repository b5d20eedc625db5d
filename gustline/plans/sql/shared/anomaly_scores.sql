WITH sound AS (
    SELECT deviceId, timestamp, rpm, angle
    FROM $turbines
    WHERE deviceId IS NOT NULL AND isfinite(rpm) AND rpm >= 0 AND angle BETWEEN -360 AND 360
), habits AS (
    SELECT deviceId, count(*) AS n, avg(rpm) AS mean_rpm, avg(angle) AS mean_angle,
        stddev_samp(rpm) AS sd_rpm, stddev_samp(angle) AS sd_angle, corr(rpm, angle) AS r,
        min(rpm) < max(rpm) AND min(angle) < max(angle) AS varies
    FROM sound
    WHERE timestamp < TIMESTAMP '2025-07-03'
    GROUP BY 1
), standardised AS (
    SELECT *, (rpm - mean_rpm) / sd_rpm AS x, (angle - mean_angle) / sd_angle AS y
    FROM sound LEFT JOIN habits USING (deviceId)
    WHERE timestamp >= TIMESTAMP '2025-07-03'
)
SELECT deviceId, timestamp, rpm, angle, coalesce(n, 0) AS n_train,
    if(n >= 10 AND varies AND 1 - r * r >= 1e-6, (x * x - 2 * r * x * y + y * y) / (1 - r * r), NULL) AS score,
    score > 16 AS anomalous
FROM standardised
