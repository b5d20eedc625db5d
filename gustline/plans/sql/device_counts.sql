SELECT deviceId, count(*) AS n FROM $kafka WHERE temperature IS NULL GROUP BY 1 ORDER BY 1 NULLS FIRST
