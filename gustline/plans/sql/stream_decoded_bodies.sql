SELECT partition_id, msg_offset, enqueued_at AT TIME ZONE 'UTC' AS enqueued_at, sender, $utf8_text AS body
FROM (SELECT *, body AS bytes FROM hub_events)
