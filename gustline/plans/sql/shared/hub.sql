-- Event-hub messages with their reading.
WITH documents AS (
    SELECT partition_id, msg_offset, enqueued_at AT TIME ZONE 'UTC' AS logged_at, sender,
        body AS payload, $json_document AS doc
    FROM hub_events
)
SELECT *, timestamp::DATE AS date FROM (SELECT *, unnest($reading) FROM documents)
