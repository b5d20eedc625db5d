SELECT site_id, message_no, sampled_at AT TIME ZONE 'UTC' AS sampled_at, winddirection,
    'WindTurbine-' || (message_no % 10 + 10) % 10 AS deviceId,
    humidity / 10 AS windspeed, 60 * humidity / 10 * 6 / 315 AS rpm,
    humidity / 10 + CASE winddirection WHEN 'NW' THEN -1 WHEN 'W' THEN 0 WHEN 'SW' THEN 1 END AS angle
FROM sensor_samples
