SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    lag(timestamp AT TIME ZONE 'UTC') OVER log AS time_before, timestamp AT TIME ZONE 'UTC' AS time_after
FROM kafka_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
