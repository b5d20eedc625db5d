SELECT *, count(*) OVER period AS n_points, avg(rpm) OVER period AS avg_rpm,
    min(rpm) OVER period AS min_rpm, max(rpm) OVER period AS max_rpm,
    lag(rpm) OVER (PARTITION BY deviceId ORDER BY timestamp) AS previous_rpm
FROM $rpm_points
WINDOW period AS (
    PARTITION BY deviceId ORDER BY timestamp RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND CURRENT ROW)
