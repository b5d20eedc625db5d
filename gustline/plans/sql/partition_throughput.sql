WITH messages AS (
    SELECT partition_id, timestamp AT TIME ZONE 'UTC' AS logged_at, coalesce(octet_length(value), 0) AS n_bytes,
        count(*) OVER (PARTITION BY partition_id, date_trunc('second', logged_at)) AS n_in_second
    FROM kafka_messages
)
SELECT partition_id, date_trunc('hour', logged_at) AS hour_start, count(*) AS n,
    sum(n_bytes)::BIGINT AS total_bytes, max(n_bytes) AS max_bytes, max(n_in_second) AS peak_per_second,
    n / sum(n) OVER (PARTITION BY hour_start) AS share
FROM messages
GROUP BY 1, 2
