SELECT partition_id, msg_offset, $utf8_text AS value, logged_at AS timestamp, headers,
    strftime(enqueued_at, '%Y-%m-%d %H:%M:%S') AS enqueuedtime
FROM (SELECT *, payload AS bytes FROM $kafka)
