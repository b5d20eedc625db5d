-- Usable turbine rows with the lower median wind of their site and minute.
WITH winds AS (
    SELECT site_id, date_trunc('minute', timestamp) AS minute_start,
        list_sort(list(windspeed))[(count(*) + 1) // 2] AS wind
    FROM $weather JOIN devices USING (deviceId)
    WHERE isfinite(windspeed) AND windspeed >= 0
    GROUP BY 1, 2
)
SELECT t.deviceId, d.site_id, model, rpm, wind
FROM $turbines t
JOIN devices d USING (deviceId)
JOIN winds w ON w.site_id = d.site_id AND minute_start = date_trunc('minute', timestamp)
WHERE isfinite(rpm) AND rpm >= 0
