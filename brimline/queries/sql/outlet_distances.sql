-- The distance from every located outlet to every other one.
SELECT a.row_id, b.row_id AS other_row_id, 2 * 6371.0 * asin(sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS km
FROM located_outlets a JOIN located_outlets b ON a.row_id <> b.row_id
