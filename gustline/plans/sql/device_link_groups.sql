WITH RECURSIVE links AS (
    SELECT DISTINCT sender, deviceId FROM $kafka SEMI JOIN devices USING (deviceId) WHERE sender IS NOT NULL
), reachable AS (
    SELECT sender, sender AS other FROM links
    UNION
    SELECT reachable.sender, there.sender
    FROM reachable JOIN links here ON here.sender = reachable.other JOIN links there USING (deviceId)
)
SELECT reachable.sender, min(other) AS group_id,
    count(DISTINCT other) AS n_senders, count(DISTINCT deviceId) AS n_devices
FROM reachable JOIN links ON links.sender = other
GROUP BY 1
