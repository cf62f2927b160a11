SELECT outlet_id,
    greatest(if(txn_months_active >= 6, txn_p95_monthly_volume, txn_max_monthly_volume),
        txn_recent_6m_avg)
    * if(txn_growth_ratio > 1.1, sqrt(least(txn_growth_ratio, 2)), 1) AS m1_quantile
FROM filled_history
