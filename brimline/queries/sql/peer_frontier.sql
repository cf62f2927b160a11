SELECT outlet_id, outlet_type, txn_p95_monthly_volume AS p95,
    quantile_cont(p95, 0.75) OVER (PARTITION BY outlet_type) AS peer_p75,
    quantile_cont(p95, 0.90) OVER (PARTITION BY outlet_type) AS peer_p90,
    if(p95 > peer_p75, greatest(p95, peer_p90), peer_p75) AS m2_peer
FROM filled_history JOIN kept_outlets USING (outlet_id)
