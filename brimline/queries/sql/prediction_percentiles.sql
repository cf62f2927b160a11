SELECT unnest([5, 10, 25, 50, 75, 90, 95, 99]) AS percentile_no,
    unnest(quantile_cont(maximum_monthly_liters, [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]))
        AS liters
FROM rule_based_potential
