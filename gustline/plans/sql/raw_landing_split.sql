SELECT 'iot_raw' AS target, logged_at::DATE AS date, count(*) AS n FROM $kafka GROUP BY 1, 2
UNION ALL
SELECT if(temperature IS NULL, 'turbine_raw', 'weather_raw'), date, count(*) FROM $kafka GROUP BY 1, 2
