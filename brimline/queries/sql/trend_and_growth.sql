SELECT outlet_id,
    if(count(*) >= 3, regr_slope(monthly_volume, time_idx), 0) AS txn_volume_trend_slope,
    coalesce(avg(monthly_volume) FILTER (time_idx >= 31), avg(monthly_volume)) AS txn_recent_6m_avg,
    coalesce(avg(monthly_volume) FILTER (time_idx <= 6), avg(monthly_volume)) AS txn_early_6m_avg,
    if(txn_early_6m_avg > 0, txn_recent_6m_avg / txn_early_6m_avg, 1) AS txn_growth_ratio
FROM monthly_rollup
GROUP BY outlet_id
