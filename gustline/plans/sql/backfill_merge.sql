WITH stored AS (SELECT * FROM $turbines), uploads AS (
    SELECT date, timestamp, deviceId, rpm, angle
    FROM $elements
    WHERE temperature IS NULL AND deviceId IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deviceId, timestamp ORDER BY logged_at DESC, partition_id DESC, msg_offset DESC, position DESC
    ) = 1
)
SELECT stored.*, 'kept' AS change FROM stored ANTI JOIN uploads USING (deviceId, timestamp)
UNION ALL
SELECT uploads.*, 'replaced' FROM uploads SEMI JOIN stored USING (deviceId, timestamp)
UNION ALL
SELECT uploads.*, 'inserted' FROM uploads ANTI JOIN stored USING (deviceId, timestamp)
