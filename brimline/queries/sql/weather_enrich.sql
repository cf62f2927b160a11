SELECT outlet_id,
    coalesce(weather_temp_jan_avg, median(weather_temp_jan_avg) OVER ()) AS weather_temp_jan_avg,
    coalesce(weather_temp_jan_max, median(weather_temp_jan_max) OVER ()) AS weather_temp_jan_max,
    coalesce(weather_precip_jan_total, median(weather_precip_jan_total) OVER ())
        AS weather_precip_jan_total,
    w.weather_temp_jan_avg + w.weather_temp_jan_max + w.weather_precip_jan_total IS NULL AS imputed
FROM located_outlets LEFT JOIN weather_summary w USING (cell_lat, cell_lon)
