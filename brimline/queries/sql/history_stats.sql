SELECT outlet_id,
    sum(monthly_volume) AS txn_total_volume_all,
    avg(monthly_volume) AS txn_avg_monthly_volume,
    median(monthly_volume) AS txn_median_monthly_volume,
    max(monthly_volume) AS txn_max_monthly_volume,
    min(monthly_volume) AS txn_min_monthly_volume,
    stddev_samp(monthly_volume) AS txn_std_monthly_volume,
    stddev_samp(monthly_volume) / avg(monthly_volume) AS txn_cv_monthly_volume,
    quantile_cont(monthly_volume, 0.9) AS txn_p90_monthly_volume,
    quantile_cont(monthly_volume, 0.95) AS txn_p95_monthly_volume,
    count(*) AS txn_months_active,
    avg(monthly_bill) AS txn_avg_monthly_bill,
    max(monthly_bill) AS txn_max_monthly_bill,
    avg(sku_count) AS txn_avg_sku_diversity,
    avg(monthly_bill) / avg(monthly_volume) AS txn_revenue_per_liter
FROM monthly_rollup
GROUP BY outlet_id
