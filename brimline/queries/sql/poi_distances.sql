-- The distance from every located outlet to every categorised element, summed up both ways.
WITH pairs AS (
    SELECT outlet_id, category, element_type, element_id, 2 * 6371.0 * asin(sqrt(
        sin(radians(lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))
            AS km
    FROM located_outlets JOIN poi_categorize ON TRUE
)
SELECT outlet_id, category, element_type, element_id, min(km) AS nearest_km,
    count(*) FILTER (km <= 1) AS within_1km
FROM pairs
GROUP BY GROUPING SETS ((outlet_id, category), (element_type, element_id))
