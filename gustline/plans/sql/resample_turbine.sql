WITH segments AS (
    SELECT deviceId, epoch_us(timestamp) AS t0, rpm AS rpm0, lead(t0) OVER series AS t1, lead(rpm) OVER series AS rpm1
    FROM $rpm_points
    WINDOW series AS (PARTITION BY deviceId ORDER BY timestamp)
), ticks AS (
    SELECT *, unnest(range(t0 - t0 % 10000000, t1, 10000000)) AS t FROM segments WHERE t1 - t0 <= 60000000
)
SELECT deviceId, make_timestamp(t0) AS grid_time, rpm0 AS rpm, false AS interpolated
FROM segments
WHERE time_bucket(INTERVAL 10 SECOND, grid_time) = grid_time
UNION ALL
SELECT deviceId, make_timestamp(t), rpm0 + (rpm1 - rpm0) * (t - t0) / (t1 - t0), true FROM ticks WHERE t > t0
