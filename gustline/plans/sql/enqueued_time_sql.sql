SELECT partition_id, msg_offset, enqueued_at, strftime(enqueued_at, '%Y-%m-%d %H:%M:%S') AS enqueuedtime
FROM $kafka
