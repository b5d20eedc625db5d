WITH RECURSIVE passes AS (
    SELECT deviceId, count(*) AS n, list(rpm) AS kept, 0 AS rounds
    FROM $turbines
    WHERE deviceId IS NOT NULL AND isfinite(rpm) AND rpm >= 0
    GROUP BY 1
    UNION ALL
    SELECT deviceId, n, list_filter(kept, lambda rpm: abs(rpm - mean) <= 3.000000000001 * stddev) AS fewer, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS stddev FROM passes)
    WHERE rounds < 10 AND list_min(kept) < list_max(kept) AND len(fewer) < len(kept)
)
SELECT deviceId, n, len(kept) AS n_kept, list_avg(kept) AS mean_rpm, list_stddev_pop(kept) AS stddev_rpm, rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY deviceId)
