SELECT 'spark_catalog' AS catalog, table_name, date, count(*) AS n, max(timestamp) AS last_timestamp
FROM (
    SELECT 'turbine_raw' AS table_name, date, timestamp FROM $turbines
    UNION ALL
    SELECT 'weather_raw', date, timestamp FROM $weather
)
GROUP BY 2, 3
