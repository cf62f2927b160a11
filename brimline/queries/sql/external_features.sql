SELECT outlet_id, coalesce(COLUMNS('^(poi|weather|pop)_.*'), 0) AS '\0'
FROM kept_outlets
LEFT JOIN poi_radius_counts USING (outlet_id)
LEFT JOIN weather_enrich USING (outlet_id)
LEFT JOIN neighbor_counts USING (outlet_id)
LEFT JOIN nearest_neighbor USING (outlet_id)
