WITH asked AS (
    SELECT round_even(grid_lat * 20, 0)::BIGINT AS cell_lat,
        round_even(grid_lon * 20, 0)::BIGINT AS cell_lon, count(DISTINCT response_id) AS attempts
    FROM weather_responses
    WHERE isfinite(grid_lat) AND isfinite(grid_lon)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (body)
FROM asked
LEFT JOIN chosen_weather USING (cell_lat, cell_lon)
LEFT JOIN weather_summary USING (cell_lat, cell_lon)
