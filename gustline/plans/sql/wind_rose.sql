SELECT deviceId,
    translate(trim(winddirection, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS direction,
    floor(windspeed / 2) * 2 AS speed_from, count(*) AS n, n / sum(n) OVER (PARTITION BY deviceId) AS share
FROM $weather
WHERE deviceId IS NOT NULL AND isfinite(windspeed) AND windspeed >= 0 AND direction <> ''
GROUP BY 1, 2, 3
