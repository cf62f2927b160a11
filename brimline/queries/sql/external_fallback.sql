SELECT 'complete' AS scenario, outlet_id, 18 AS feature_count, poi_total, weather_temp_jan_avg,
    pop_outlets_2km
FROM external_features
UNION ALL SELECT 'poi_only', outlet_id, 11, poi_total, NULL, NULL FROM external_features
UNION ALL SELECT 'absent', outlet_id, 11, 0, NULL, NULL FROM external_features
