SELECT distributor_id, outlet_id,
    row_number() OVER (PARTITION BY distributor_id
        ORDER BY maximum_monthly_liters - txn_recent_6m_avg DESC, outlet_id)::INT AS headroom_rank,
    is_constrained, maximum_monthly_liters, txn_recent_6m_avg AS recent_liters,
    maximum_monthly_liters - txn_recent_6m_avg AS headroom_liters
FROM rule_based_potential JOIN transaction_features USING (outlet_id)
WHERE headroom_liters >= 1
QUALIFY headroom_rank <= 20
