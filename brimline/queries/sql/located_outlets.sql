SELECT row_id, outlet_id, latitude, longitude,
    round_even(latitude * 20, 0)::BIGINT AS cell_lat, round_even(longitude * 20, 0)::BIGINT AS cell_lon
FROM clean_coordinates
WHERE dq_failure_reason IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
