SELECT outlet_id, count(*) FILTER (km <= 0.5) AS pop_outlets_500m,
    count(*) FILTER (km <= 1) AS pop_outlets_1km, count(*) FILTER (km <= 2) AS pop_outlets_2km
FROM located_outlets LEFT JOIN outlet_distances USING (row_id)
GROUP BY outlet_id
