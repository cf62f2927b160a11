SELECT count(*) AS outlets, count(*) FILTER (maximum_monthly_liters <= 0) AS non_positive,
    min(maximum_monthly_liters) AS min_liters, max(maximum_monthly_liters) AS max_liters,
    avg(maximum_monthly_liters) AS mean_liters, median(maximum_monthly_liters) AS median_liters,
    stddev_samp(maximum_monthly_liters) AS std_liters,
    avg((maximum_monthly_liters >= txn_avg_monthly_volume - 1e-6)::INT) AS share_above_avg,
    avg((maximum_monthly_liters >= txn_max_monthly_volume - 1e-6)::INT) AS share_above_max
FROM rule_based_potential JOIN filled_history USING (outlet_id)
