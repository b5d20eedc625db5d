-- One row per element of a batched message, with its reading.
WITH documents AS (
    SELECT partition_id, msg_offset, logged_at,
        (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS doc
    FROM $batches
)
SELECT *, timestamp::DATE AS date FROM (SELECT *, unnest($reading) FROM documents)
