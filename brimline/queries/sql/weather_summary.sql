SELECT cell_lat, cell_lon, avg(temperature_2m_mean) AS weather_temp_jan_avg,
    max(temperature_2m_mean) AS weather_temp_jan_max,
    sum(precipitation_sum) AS weather_precip_jan_total
FROM chosen_weather LEFT JOIN weather_daily USING (cell_lat, cell_lon)
GROUP BY ALL
