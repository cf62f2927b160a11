-- The earliest usable response of each grid cell.
SELECT round_even(grid_lat * 20, 0)::BIGINT AS cell_lat,
    round_even(grid_lon * 20, 0)::BIGINT AS cell_lon,
    min(response_id) AS response_id, arg_min(body, response_id) AS body
FROM weather_responses
WHERE http_status = 200 AND isfinite(grid_lat) AND isfinite(grid_lon)
    AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
GROUP BY 1, 2
