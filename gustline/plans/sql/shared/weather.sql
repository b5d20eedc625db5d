-- Signals pass through text because Parquet statistics omit NaN, from which DuckDB concludes that there is none.
SELECT date, deviceid AS deviceId, timestamp AT TIME ZONE 'UTC' AS timestamp,
    temperature::VARCHAR::DOUBLE AS temperature, humidity::VARCHAR::DOUBLE AS humidity,
    windspeed::VARCHAR::DOUBLE AS windspeed, winddirection
FROM weather_history
