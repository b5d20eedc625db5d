WITH seen AS (
    SELECT deviceId, count(*) AS n, max(timestamp) AS last_seen
    FROM (SELECT deviceId, timestamp FROM $turbines UNION ALL SELECT deviceId, timestamp FROM $weather)
    WHERE deviceId IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(seen.deviceId, devices.deviceid) AS deviceId, site_id, coalesce(n, 0) AS n, last_seen,
    CASE WHEN devices.deviceid IS NULL THEN 'unregistered'
        WHEN seen.deviceId IS NULL THEN 'never_seen'
        WHEN last_seen IS NULL OR last_seen < max(last_seen) OVER () - INTERVAL 24 HOUR THEN 'silent'
        ELSE 'active' END AS status
FROM seen FULL JOIN devices ON seen.deviceId = devices.deviceid
