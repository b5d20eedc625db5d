SELECT deviceId, count(*) AS n,
    count(*) FILTER (weatherAlert = (temperature > 30)) AS n_agree,
    count(*) FILTER (temperature > 30 AND NOT weatherAlert) AS n_missed,
    count(*) FILTER (temperature <= 30 AND weatherAlert) AS n_spurious,
    count(*) FILTER (weatherAlert IS NULL) AS n_no_flag
FROM $kafka
WHERE isfinite(temperature)
GROUP BY ALL
