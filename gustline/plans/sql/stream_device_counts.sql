SELECT deviceId, count(*) AS n FROM $turbines GROUP BY 1 ORDER BY 1 NULLS FIRST
