SELECT outlet_id,
    coalesce(p.maximum_monthly_liters, median(p.maximum_monthly_liters) OVER ())
        AS maximum_monthly_liters,
    p.maximum_monthly_liters IS NULL AS reinjected
FROM (SELECT DISTINCT outlet_id FROM clean_outlets WHERE outlet_id IS NOT NULL)
LEFT JOIN rule_based_potential p USING (outlet_id)
