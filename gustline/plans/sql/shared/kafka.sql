-- Kafka messages with their reading, flags, enqueued time and latencies.
WITH documents AS (
    SELECT partition_id, msg_offset, timestamp AT TIME ZONE 'UTC' AS logged_at, sender, headers,
        value AS payload, $json_document AS doc,
        list_filter(headers, lambda h: h.key = 'iothub-enqueuedtime')[-1].value AS encoded,
        CASE WHEN octet_length(encoded) = 9 THEN ('0x' || hex(encoded)[3:])::UBIGINT END AS millis,
        CASE list_filter(headers, lambda h: h.key = 'weatherAlert')[-1].value
            WHEN 'true'::BLOB THEN true WHEN 'false'::BLOB THEN false END AS weatherAlert,
        CASE list_filter(headers, lambda h: h.key = 'equipmentAlert')[-1].value
            WHEN 'true'::BLOB THEN true WHEN 'false'::BLOB THEN false END AS equipmentAlert
    FROM kafka_messages
), readings AS (
    SELECT *, unnest($reading),
        CASE WHEN millis < 253402300800000 THEN epoch_ms(millis::BIGINT) END AS enqueued_at
    FROM documents
)
SELECT *, timestamp::DATE AS date,
    epoch_ms(enqueued_at) - epoch_ms(date_trunc('millisecond', timestamp)) AS device_latency_ms,
    epoch_ms(date_trunc('millisecond', logged_at)) - epoch_ms(enqueued_at) AS ingest_latency_ms
FROM readings
