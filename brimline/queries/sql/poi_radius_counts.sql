SELECT outlet_id,
    sum(if(category = 'schools', within_1km, 0))::BIGINT AS poi_schools,
    sum(if(category = 'hospitals', within_1km, 0))::BIGINT AS poi_hospitals,
    sum(if(category = 'bus_stops', within_1km, 0))::BIGINT AS poi_bus_stops,
    sum(if(category = 'banks', within_1km, 0))::BIGINT AS poi_banks,
    sum(if(category = 'shops', within_1km, 0))::BIGINT AS poi_shops,
    sum(if(category = 'worship', within_1km, 0))::BIGINT AS poi_worship,
    sum(if(category = 'restaurants', within_1km, 0))::BIGINT AS poi_restaurants,
    sum(if(category = 'tourism', within_1km, 0))::BIGINT AS poi_tourism,
    sum(if(category = 'fuel', within_1km, 0))::BIGINT AS poi_fuel,
    sum(if(category = 'markets', within_1km, 0))::BIGINT AS poi_markets,
    coalesce(sum(within_1km), 0)::BIGINT AS poi_total
FROM located_outlets LEFT JOIN poi_distances USING (outlet_id)
GROUP BY outlet_id
