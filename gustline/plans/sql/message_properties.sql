WITH decoded AS (
    SELECT *, list_transform([
        list_filter(headers, lambda h: h.key = 'iothub-connection-device-id')[-1].value,
        list_filter(headers, lambda h: h.key = 'iothub-message-source')[-1].value
    ], lambda bytes: $utf8_text) AS texts
    FROM $kafka
)
SELECT partition_id, msg_offset, weatherAlert, equipmentAlert,
    texts[1] AS connection_device_id, texts[2] AS message_source,
    coalesce(list_sort(list_distinct(list_transform(headers, lambda h: h.key))), []) AS header_keys
FROM decoded
