SELECT outlet_id, distributor_id, h.* EXCLUDE (outlet_id), COLUMNS('^outlet_type_'),
    coalesce(COLUMNS('^geo_.*'), 0) AS '\0', s.* EXCLUDE (outlet_id, distributor_id, jan_label),
    e.* EXCLUDE (outlet_id), cal_holidays_jan, cal_poya_days_jan
FROM filled_history h
JOIN outlet_attributes USING (outlet_id)
JOIN geo_features USING (outlet_id)
JOIN seasonality_factor s USING (outlet_id)
JOIN external_features e USING (outlet_id)
JOIN holiday_features ON TRUE
