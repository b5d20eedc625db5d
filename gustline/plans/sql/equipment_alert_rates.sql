SELECT deviceId, date, count(DISTINCT timestamp) AS n_reports,
    count(DISTINCT timestamp) FILTER (equipmentAlert) AS n_alerts, n_alerts / n_reports AS alert_share,
    min(timestamp) FILTER (equipmentAlert) AS first_alert, max(timestamp) FILTER (equipmentAlert) AS last_alert
FROM $kafka
WHERE equipmentAlert IS NOT NULL AND deviceId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
