-- Signals pass through text because Parquet statistics omit NaN, from which DuckDB concludes that there is none.
SELECT date, timestamp AT TIME ZONE 'UTC' AS timestamp, deviceid AS deviceId,
    rpm::VARCHAR::DOUBLE AS rpm, angle::VARCHAR::DOUBLE AS angle
FROM turbine_history
