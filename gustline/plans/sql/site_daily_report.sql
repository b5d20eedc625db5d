WITH readings AS (
    SELECT *, true AS is_turbine FROM $turbines UNION ALL BY NAME SELECT *, false AS is_turbine FROM $weather
), sited AS (
    SELECT * REPLACE (timestamp::DATE AS date)
    FROM readings JOIN devices USING (deviceId)
    WHERE timestamp IS NOT NULL AND site_id IS NOT NULL
)
SELECT CASE WHEN site_id IS NULL THEN 'fleet' WHEN date IS NULL THEN 'site' ELSE 'site_day' END AS level,
    site_id, date, count(*) FILTER (is_turbine) AS n_turbine_rows, count(*) FILTER (NOT is_turbine) AS n_weather_rows,
    count(DISTINCT deviceId) FILTER (is_turbine) AS n_turbines,
    avg(rpm) FILTER (isfinite(rpm) AND rpm >= 0) AS avg_rpm,
    avg(windspeed) FILTER (isfinite(windspeed) AND windspeed >= 0) AS avg_windspeed,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM sited
GROUP BY ROLLUP (site_id, date)
