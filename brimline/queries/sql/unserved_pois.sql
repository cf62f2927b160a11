SELECT round_even(lat * 20, 0)::BIGINT AS cell_lat, round_even(lon * 20, 0)::BIGINT AS cell_lon,
    count(*) AS pois, count(*) FILTER (coalesce(within_1km, 0) = 0) AS unserved_pois
FROM (SELECT DISTINCT element_type, element_id, lat, lon FROM poi_categorize)
LEFT JOIN poi_distances USING (element_type, element_id)
GROUP BY 1, 2
HAVING unserved_pois > 0
