-- Key-value rows with the finite number that their value spells, if any.
SELECT deviceid AS deviceId, timestamp AT TIME ZONE 'UTC' AS timestamp, key, value,
    CASE WHEN regexp_full_match(trim(value, ' '), '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number
FROM signal_history
