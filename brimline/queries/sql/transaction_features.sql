SELECT outlet_id, distributor_id, h.* EXCLUDE (outlet_id), txn_volume_trend_slope,
    txn_recent_6m_avg, txn_growth_ratio
FROM history_stats h
JOIN trend_and_growth USING (outlet_id)
JOIN dominant_distributor USING (outlet_id)
