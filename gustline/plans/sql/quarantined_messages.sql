SELECT partition_id, msg_offset, logged_at AS enqueued_at, sender, payload AS body,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
        WHEN json_type(doc) = 'OBJECT' THEN 'no_device'
        ELSE 'not_object' END AS reason
FROM $hub
WHERE deviceId IS NULL
