WITH messages AS (
    SELECT *, timestamp IS NULL AND coalesce(deviceId, winddirection) IS NULL
        AND coalesce(temperature, humidity, windspeed, rpm, angle) IS NULL AS unreadable
    FROM $hub
)
SELECT sender, logged_at::DATE AS date, count(*) AS n,
    count(*) FILTER (unreadable) AS n_unreadable,
    count(*) FILTER (NOT unreadable AND deviceId IS NULL) AS n_no_device,
    count(*) FILTER (NOT unreadable AND timestamp IS NULL) AS n_no_time,
    count(*) FILTER (logged_at > timestamp + INTERVAL 60 SECOND) AS n_late,
    count(*) FILTER (logged_at < timestamp - INTERVAL 60 SECOND) AS n_early,
    count(payload) - count(DISTINCT payload) AS n_repeats
FROM messages
GROUP BY 1, 2
