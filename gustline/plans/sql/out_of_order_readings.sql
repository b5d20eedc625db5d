WITH ordered AS (
    SELECT partition_id, msg_offset, deviceId, timestamp, max(timestamp) OVER (
        PARTITION BY deviceId ORDER BY logged_at, partition_id, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM $kafka
    WHERE deviceId IS NOT NULL AND timestamp <= logged_at + INTERVAL 1 HOUR
)
SELECT *,
    epoch_ms(date_trunc('millisecond', newest_before)) - epoch_ms(date_trunc('millisecond', timestamp)) AS behind_ms
FROM ordered
WHERE timestamp < newest_before
