SELECT deviceId, timestamp, timestamp::DATE AS date, rpm, angle,
    count(*) OVER (PARTITION BY deviceId, timestamp) AS n_copies
FROM $turbines
WHERE starts_with(deviceId, 'WindTurbine-') AND timestamp IS NOT NULL
    AND isfinite(rpm) AND rpm >= 0 AND angle BETWEEN -360 AND 360
QUALIFY row_number() OVER (PARTITION BY deviceId, timestamp ORDER BY rpm DESC, angle DESC) = 1
