WITH entries AS (
    SELECT timestamp AT TIME ZONE 'UTC' AS logged_at,
        (generate_subscripts(headers, 1) - 1)::INT AS position, unnest(headers) AS entry
    FROM kafka_messages
)
SELECT entry.key AS key, position, count(*) AS n, count(*) FILTER (entry.value IS NULL) AS n_null,
    min(octet_length(entry.value))::INT AS min_bytes, max(octet_length(entry.value))::INT AS max_bytes,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM entries
GROUP BY 1, 2
