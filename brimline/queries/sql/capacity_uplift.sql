SELECT outlet_id, is_constrained,
    least(greatest(1 + (outlet_size_encoded / 2.5) * ((outlet_cooler_count + 1) / 3) * 0.15, 1.05),
        1.5)
        AS uplift,
    greatest(txn_p95_monthly_volume * if(is_constrained, uplift, 1), txn_max_monthly_volume)
        AS m3_uplift
FROM filled_history JOIN constraint_flags USING (outlet_id)
