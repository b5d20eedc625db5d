-- One row per signal of a Kafka message. Very small and very large numbers take an exponent, as in 4.0E-4.
WITH readings AS (SELECT * FROM $kafka), numbers AS (
    SELECT deviceId, timestamp,
        unnest(['temperature', 'humidity', 'windspeed', 'rpm', 'angle']) AS key,
        unnest([temperature, humidity, windspeed, rpm, angle]) AS number
    FROM readings
), spelled AS (
    SELECT deviceId, timestamp, key, CASE
        WHEN isnan(number) THEN 'NaN'
        WHEN isinf(number) THEN if(number < 0, '-Infinity', 'Infinity')
        WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN number::VARCHAR
        ELSE if(number < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
            || 'E' || split_part(printf('%.15e', number), 'e', 2)::INT END AS value
    FROM (SELECT *, trim(replace(split_part(abs(number)::VARCHAR, 'e', 1), '.', ''), '0') AS digits FROM numbers)
    UNION ALL
    SELECT deviceId, timestamp, 'winddirection', winddirection FROM readings
)
SELECT $type_by_name AS deviceType, * FROM spelled WHERE value IS NOT NULL
