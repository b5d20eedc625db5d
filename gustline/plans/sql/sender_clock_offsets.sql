WITH senders AS (
    SELECT sender, count(*) AS n, list_sort(list(device_latency_ms)) AS latencies
    FROM $kafka
    WHERE sender IS NOT NULL AND device_latency_ms IS NOT NULL
    GROUP BY 1
), offsets AS (
    SELECT *, latencies[(n + 1) // 2] AS offset_ms FROM senders
)
SELECT sender, n, offset_ms,
    list_sort(list_transform(latencies, lambda ms: abs(ms - offset_ms)))[(n + 1) // 2] AS spread_ms,
    offset_ms BETWEEN -1000 AND 1000 AS in_sync
FROM offsets
