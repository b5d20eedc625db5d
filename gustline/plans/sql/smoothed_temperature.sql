WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp) AS i FROM $temperature_points
), steps AS (
    SELECT *, temperature AS smoothed FROM points WHERE i = 1
    UNION ALL
    SELECT p.*,
        p.temperature + (s.smoothed - p.temperature) * pow(0.5, (epoch_us(p.timestamp) - epoch_us(s.timestamp)) / 6e7)
    FROM steps s JOIN points p ON p.deviceId = s.deviceId AND p.i = s.i + 1
)
SELECT deviceId, timestamp, temperature, smoothed FROM steps
