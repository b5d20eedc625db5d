WITH flags AS (
    SELECT partition_id, msg_offset, unnest(['weatherAlert', 'equipmentAlert']) AS alert, deviceId,
        logged_at AS timestamp, unnest([weatherAlert, equipmentAlert]) AS raised
    FROM $kafka
)
SELECT *
FROM flags
WHERE deviceId IS NOT NULL AND raised IS NOT NULL
QUALIFY raised <> lag(raised, 1, false) OVER (PARTITION BY deviceId, alert ORDER BY timestamp, partition_id, msg_offset)
