SELECT element_type, element_id, unnest(list_distinct([
    if(amenity = 'school', 'schools', NULL),
    if(amenity = 'place_of_worship', 'worship', NULL),
    if(amenity = 'fuel', 'fuel', NULL),
    if(highway = 'bus_stop', 'bus_stops', NULL),
    if(regexp_matches(amenity, 'hospital|clinic|doctors'), 'hospitals', NULL),
    if(regexp_matches(amenity, 'bank|atm'), 'banks', NULL),
    if(regexp_matches(amenity, 'restaurant|cafe|fast_food'), 'restaurants', NULL),
    if(contains(amenity, 'marketplace'), 'markets', NULL),
    if(shop IS NOT NULL, 'shops', NULL),
    if(tourism IS NOT NULL, 'tourism', NULL)
])) AS category, lat, lon
FROM poi_elements
