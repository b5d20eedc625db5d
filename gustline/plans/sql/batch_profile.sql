WITH contents AS (
    SELECT partition_id, msg_offset, count(*) AS n_elements, count(DISTINCT deviceId) AS n_devices,
        min(timestamp) AS oldest, max(timestamp) AS newest
    FROM $elements
    GROUP BY ALL
)
SELECT partition_id, msg_offset, coalesce(octet_length(payload), 0) AS n_bytes, n_bytes / 262144 AS fill,
    elements IS NOT NULL AS readable, coalesce(n_elements, 0) AS n_elements, coalesce(n_devices, 0) AS n_devices,
    oldest, newest,
    epoch_ms(date_trunc('millisecond', logged_at)) - epoch_ms(date_trunc('millisecond', oldest)) AS wait_ms
FROM $batches LEFT JOIN contents USING (partition_id, msg_offset)
