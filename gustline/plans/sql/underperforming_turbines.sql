WITH ratios AS (
    SELECT site_id, deviceId, count(*) AS n, sum(rpm) / sum(60 * wind * 6 / 315) AS ratio
    FROM $rpm_in_wind
    WHERE wind > 0
    GROUP BY 1, 2
)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY ratio, deviceId))::INT AS place, deviceId, n, ratio
FROM ratios
QUALIFY place <= 3
