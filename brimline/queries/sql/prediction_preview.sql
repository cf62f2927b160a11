SELECT outlet_id, maximum_monthly_liters FROM rule_based_potential ORDER BY outlet_id LIMIT 10
