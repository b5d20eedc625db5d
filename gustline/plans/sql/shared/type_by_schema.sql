CASE WHEN timestamp IS NULL OR deviceId IS NULL THEN NULL
    WHEN isfinite(temperature) AND isfinite(humidity) AND isfinite(windspeed) AND winddirection IS NOT NULL
        THEN 'atmospheric_v1'
    WHEN isfinite(rpm) AND isfinite(angle) THEN 'turbine_v1' END
