SELECT partition_id, msg_offset, timestamp, deviceId, temperature, humidity, windspeed, winddirection, rpm, angle, date
FROM $kafka
