WITH typed AS (SELECT *, $type_by_schema AS deviceType FROM $kafka)
SELECT partition_id, msg_offset, 'weather_raw' AS target, deviceType, timestamp, deviceId,
    temperature, humidity, windspeed, winddirection
FROM typed WHERE deviceType = 'atmospheric_v1'
UNION ALL BY NAME
SELECT partition_id, msg_offset, 'turbine_raw' AS target, deviceType, timestamp, deviceId, rpm, angle
FROM typed WHERE deviceType = 'turbine_v1'
UNION ALL BY NAME
SELECT partition_id, msg_offset, 'quarantine' AS target FROM typed WHERE deviceType IS NULL
