WITH readings AS (
    SELECT t.*, site_id, row_number() OVER () AS id FROM $turbines t LEFT JOIN devices USING (deviceId)
), candidates AS (
    SELECT w.*, site_id
    FROM $weather w JOIN devices USING (deviceId)
    WHERE isfinite(temperature) AND isfinite(windspeed) AND windspeed >= 0
)
SELECT r.deviceId, r.timestamp, rpm, angle, r.site_id,
    c.deviceId AS station, c.timestamp AS weather_timestamp, windspeed, temperature
FROM readings r
LEFT JOIN candidates c
    ON c.site_id = r.site_id AND c.timestamp BETWEEN r.timestamp - INTERVAL 60 SECOND AND r.timestamp
QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.timestamp DESC, station, windspeed DESC, temperature DESC) = 1
