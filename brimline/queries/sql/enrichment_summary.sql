WITH watched AS (
    SELECT p.* EXCLUDE (outlet_id, poi_total), weather_temp_jan_avg, weather_precip_jan_total,
        pop_outlets_2km
    FROM poi_radius_counts p
    JOIN weather_enrich USING (outlet_id)
    JOIN neighbor_counts USING (outlet_id)
), at_least_one_row AS (
    SELECT watched.* FROM range(1) LEFT JOIN watched ON TRUE
)
SELECT feature, count(amount) AS outlets, avg(amount) AS mean_value
FROM at_least_one_row UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(*)))
GROUP BY feature
