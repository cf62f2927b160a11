SELECT outlet_id, months_active, f.is_constrained, m1_quantile, m3_uplift
FROM constraint_flags f JOIN quantile_uncap USING (outlet_id) JOIN capacity_uplift USING (outlet_id)
WHERE months_active > 0
