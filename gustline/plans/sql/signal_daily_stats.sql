SELECT deviceId, key, timestamp::DATE AS date, count(*) AS n, count(number) AS n_numeric,
    min(number) AS min_value, avg(number) AS avg_value, max(number) AS max_value
FROM $signals
GROUP BY ALL
