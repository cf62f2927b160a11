SELECT a.outlet_id AS outlet_a, b.outlet_id AS outlet_b, km AS distance_km
FROM outlet_distances d
JOIN located_outlets a ON a.row_id = d.row_id
JOIN located_outlets b ON b.row_id = d.other_row_id
WHERE km <= 0.5 AND a.outlet_id < b.outlet_id
