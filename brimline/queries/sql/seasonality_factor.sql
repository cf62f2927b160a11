SELECT outlet_id, distributor_id, seasonality_index AS jan_label,
    coalesce(factor, 1) AS dist_seasonality_jan_encoded,
    province IS NOT DISTINCT FROM 'Central' AS province_central,
    province IS NOT DISTINCT FROM 'North-Western' AS province_north_western,
    province IS NOT DISTINCT FROM 'Southern' AS province_southern,
    province IS NOT DISTINCT FROM 'Western' AS province_western
FROM dominant_distributor
LEFT JOIN (SELECT * FROM usual_ratings WHERE season_month = 1) USING (distributor_id)
LEFT JOIN distributors USING (distributor_id)
