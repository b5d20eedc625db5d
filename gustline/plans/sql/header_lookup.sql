SELECT partition_id, msg_offset, coalesce(len(headers), 0)::INT AS n_headers,
    list_max(list_transform(headers, lambda h, i: if(h.key = 'iothub-enqueuedtime', i - 1, NULL)))::INT AS position,
    headers[position + 1].value AS value_by_key, headers[4].key AS key_at_3, headers[4].value AS value_at_3,
    coalesce(position = 3, false) AS index_is_right
FROM kafka_messages
