SELECT outlet_id, txn_months_active AS months_active, txn_cv_monthly_volume AS cv,
    coalesce(txn_p95_monthly_volume / nullif(txn_max_monthly_volume, 0), 0) AS top_ratio,
    months_active >= 6 AND (cv < 0.3 OR top_ratio > 0.9) AS is_constrained
FROM filled_history
