SELECT coalesce($type_by_name, 'unknown') AS deviceType, member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS n, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    member.key IN ('timestamp', 'deviceId', 'temperature', 'humidity', 'windspeed', 'winddirection', 'rpm', 'angle')
        AS declared
FROM (SELECT deviceId, logged_at, doc FROM $kafka WHERE json_type(doc) = 'OBJECT') objects
JOIN LATERAL json_each(objects.doc) member ON true
GROUP BY ALL
