SELECT outlet_size_encoded, count(*) AS outlets, avg(maximum_monthly_liters) AS mean_liters,
    mean_liters > lag(mean_liters) OVER (ORDER BY outlet_size_encoded) AS above_previous
FROM rule_based_potential JOIN outlet_attributes USING (outlet_id)
GROUP BY outlet_size_encoded
