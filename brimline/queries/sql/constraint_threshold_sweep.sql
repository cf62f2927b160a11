WITH signals AS (
    SELECT *, months_active >= 6 AND cv < cv_percent / 100 AS steady,
        months_active >= 6 AND top_ratio > top_percent / 100 AS flat
    FROM unnest([20, 30, 40]) a (cv_percent)
    JOIN unnest([85, 90, 95]) b (top_percent) ON TRUE
    LEFT JOIN constraint_flags ON TRUE
    LEFT JOIN capacity_uplift USING (outlet_id)
    LEFT JOIN filled_history USING (outlet_id)
)
SELECT cv_percent, top_percent, count(*) FILTER (steady OR flat) AS constrained_outlets,
    count(*) FILTER (steady AND NOT flat) AS low_cv_only,
    count(*) FILTER (flat AND NOT steady) AS flat_top_only,
    coalesce(sum(greatest(txn_p95_monthly_volume * if(steady OR flat, uplift, 1),
        txn_max_monthly_volume)), 0) AS total_m3_liters
FROM signals
GROUP BY cv_percent, top_percent
