SELECT partition_id, msg_offset, position,
    timestamp, deviceId, temperature, humidity, windspeed, winddirection, rpm, angle
FROM $elements
