SELECT if(temperature IS NULL, 'turbine_v1', 'atmospheric_v1') AS by_temperature,
    coalesce($type_by_schema, 'none') AS by_schema, coalesce($type_by_name, 'none') AS by_name,
    count(*) AS n,
    count(*) FILTER (if(temperature IS NULL,
        humidity IS NOT NULL OR windspeed IS NOT NULL OR winddirection IS NOT NULL,
        rpm IS NOT NULL OR angle IS NOT NULL)) AS n_losing_signals
FROM $kafka
GROUP BY ALL
