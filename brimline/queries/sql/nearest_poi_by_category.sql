SELECT outlet_id, category, nearest_km AS distance_km FROM poi_distances WHERE outlet_id IS NOT NULL
