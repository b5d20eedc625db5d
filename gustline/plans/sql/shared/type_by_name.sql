CASE WHEN starts_with(deviceId, 'WindTurbine-') THEN 'turbine_v1'
    WHEN starts_with(deviceId, 'WeatherCapture') THEN 'atmospheric_v1' END
