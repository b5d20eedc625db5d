SELECT model, floor(wind * 2) / 2 AS wind_from, count(*) AS n, count(DISTINCT deviceId) AS n_turbines,
    avg(rpm) AS avg_rpm, list_sort(list(rpm))[(count(*) + 1) // 2] AS median_rpm
FROM $rpm_in_wind
GROUP BY 1, 2
