SELECT deviceId, count(*) AS n_estimate, (sum(n_estimate) OVER ())::BIGINT AS total
FROM $kafka
WHERE deviceId IS NOT NULL
GROUP BY 1
QUALIFY 100 * n_estimate > total
