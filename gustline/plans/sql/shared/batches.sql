-- Batched messages with the list of their elements, which is null for an unreadable batch.
WITH documents AS (
    SELECT partition_id, msg_offset, timestamp AT TIME ZONE 'UTC' AS logged_at,
        value AS payload, $json_document AS whole
    FROM batched_messages
), listed AS (
    SELECT *, CASE json_type(whole) WHEN 'OBJECT' THEN [whole] WHEN 'ARRAY' THEN whole -> '$[*]' END AS items
    FROM documents
)
SELECT partition_id, msg_offset, logged_at, payload,
    CASE WHEN len(list_filter(items, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
        THEN items END AS elements
FROM listed
