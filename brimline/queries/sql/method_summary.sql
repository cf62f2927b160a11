WITH methods AS (
    SELECT unnest(['m1_quantile', 'm2_peer', 'm3_uplift', 'm4_ml_ceiling']) AS method_name,
        unnest([m1_quantile, m2_peer, m3_uplift, m4_ml_ceiling]) AS liters
    FROM range(1) LEFT JOIN rule_based_potential ON TRUE
)
SELECT method_name, count(liters) AS outlets, avg(liters) AS mean_liters,
    median(liters) AS median_liters
FROM methods
GROUP BY method_name
