SELECT cell_lat, cell_lon, cell_lat / 20 AS grid_lat, cell_lon / 20 AS grid_lon,
    count(*) AS outlets, count(response_id) > 0 AS answered
FROM located_outlets LEFT JOIN chosen_weather USING (cell_lat, cell_lon)
GROUP BY ALL
