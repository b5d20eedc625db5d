SELECT partition_id, msg_offset, position, if(temperature IS NULL, 'turbine_raw', 'weather_raw') AS target,
    date, timestamp, deviceId, temperature,
    if(target = 'weather_raw', humidity, NULL) AS humidity,
    if(target = 'weather_raw', windspeed, NULL) AS windspeed,
    if(target = 'weather_raw', winddirection, NULL) AS winddirection,
    if(target = 'turbine_raw', rpm, NULL) AS rpm,
    if(target = 'turbine_raw', angle, NULL) AS angle
FROM $elements
