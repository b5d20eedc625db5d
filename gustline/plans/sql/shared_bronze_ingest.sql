WITH readings AS (
    SELECT temperature IS NULL AS is_turbine, * FROM $hub
    UNION ALL BY NAME
    SELECT temperature IS NULL AS is_turbine, * FROM $elements
    UNION ALL BY NAME
    SELECT $type_by_schema = 'turbine_v1' AS is_turbine, * FROM $kafka
)
SELECT 'weather_raw' AS target, date, timestamp, deviceId, temperature, humidity, windspeed, winddirection
FROM readings WHERE NOT is_turbine
UNION ALL BY NAME
SELECT 'turbine_raw' AS target, date, timestamp, deviceId, rpm, angle FROM readings WHERE is_turbine
