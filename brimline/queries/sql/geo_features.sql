WITH density AS (
    SELECT a.outlet_id, count(*)::DOUBLE - 1 AS others
    FROM located_outlets a JOIN located_outlets b
        ON sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2) < 0.018
    GROUP BY a.outlet_id
), places AS (
    SELECT * FROM clean_coordinates WHERE dq_failure_reason IS NULL
)
SELECT outlet_id, coalesce(latitude, median(latitude) OVER ()) AS geo_latitude,
    coalesce(longitude, median(longitude) OVER ()) AS geo_longitude,
    coalesce(others, median(others) OVER ()) AS geo_outlet_density_2km
FROM kept_outlets LEFT JOIN places USING (outlet_id) LEFT JOIN density USING (outlet_id)
