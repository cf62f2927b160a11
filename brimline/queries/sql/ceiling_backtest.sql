WITH known AS (
    SELECT outlet_id, count(*) AS months, avg(monthly_volume) AS mean, max(monthly_volume) AS best,
        quantile_cont(monthly_volume, 0.95) AS p95, stddev_samp(monthly_volume) / mean AS cv,
        coalesce(avg(monthly_volume) FILTER (time_idx >= 19), mean) AS recent,
        recent / coalesce(avg(monthly_volume) FILTER (time_idx <= 6), mean) AS growth
    FROM monthly_rollup
    WHERE time_idx <= 24
    GROUP BY outlet_id
), ceilings AS (
    SELECT outlet_id, unnest(['mean', 'p95', 'm1_quantile', 'm3_uplift']) AS method_name, unnest([
        mean,
        p95,
        greatest(if(months >= 6, p95, best), recent) * if(growth > 1.1, sqrt(least(growth, 2)), 1),
        greatest(p95 * if(months >= 6 AND (cv < 0.3 OR p95 / best > 0.9), uplift, 1), best)
    ]) AS liters
    FROM range(1) LEFT JOIN known ON TRUE LEFT JOIN capacity_uplift USING (outlet_id)
)
SELECT method_name, count(DISTINCT m.outlet_id) AS outlets, count(m.outlet_id) AS outlet_months,
    count(*) FILTER (monthly_volume > liters + 1e-6) AS exceeded_months,
    avg(monthly_volume / liters) AS mean_utilisation
FROM ceilings c LEFT JOIN monthly_rollup m ON m.outlet_id = c.outlet_id AND time_idx > 24
GROUP BY method_name
