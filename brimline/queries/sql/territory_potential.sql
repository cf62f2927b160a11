WITH members AS (
    SELECT unnest(['distributor', 'province', 'network']) AS territory_level,
        unnest([distributor_id, province, 'all']) AS territory,
        is_constrained, maximum_monthly_liters, txn_recent_6m_avg
    FROM rule_based_potential
    JOIN filled_history USING (outlet_id)
    JOIN dominant_distributor USING (outlet_id)
    LEFT JOIN distributors USING (distributor_id)
)
SELECT territory_level, territory, count(*) AS outlets,
    count(*) FILTER (is_constrained) AS constrained_outlets,
    sum(maximum_monthly_liters) AS potential_liters, sum(txn_recent_6m_avg) AS recent_liters
FROM members
GROUP BY ALL
