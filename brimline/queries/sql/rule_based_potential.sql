SELECT outlet_id, is_constrained, m1_quantile, m2_peer, m3_uplift, p95 AS m4_ml_ceiling,
    if(is_constrained,
        0.15 * m1_quantile + 0.15 * m2_peer + 0.30 * m3_uplift + 0.40 * p95,
        0.30 * m1_quantile + 0.25 * m2_peer + 0.15 * m3_uplift + 0.30 * p95) AS raw_potential,
    round_even(greatest(raw_potential * dist_seasonality_jan_encoded, txn_avg_monthly_volume) * 100, 0)
        / 100 AS maximum_monthly_liters
FROM filled_history
JOIN quantile_uncap USING (outlet_id)
JOIN peer_frontier USING (outlet_id)
JOIN capacity_uplift USING (outlet_id)
JOIN seasonality_factor USING (outlet_id)
