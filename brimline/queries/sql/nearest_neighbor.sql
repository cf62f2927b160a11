SELECT outlet_id, round_even(min(km) * 1000, 0) / 1000 AS pop_nearest_outlet_km
FROM located_outlets LEFT JOIN outlet_distances USING (row_id)
GROUP BY outlet_id
