SELECT deviceId, date_trunc('hour', timestamp) AS hour_start, count(*) AS n, count(speed) AS n_rpm,
    min(speed) AS min_rpm, avg(speed) AS avg_rpm, max(speed) AS max_rpm,
    avg(angle) FILTER (angle BETWEEN -360 AND 360) AS avg_angle
FROM (SELECT *, if(isfinite(rpm) AND rpm >= 0, rpm, NULL) AS speed FROM $turbines)
WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
