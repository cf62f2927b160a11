SELECT round(dist_seasonality_jan_encoded * 100)::INT AS factor_percent, count(*) AS outlets
FROM seasonality_factor
GROUP BY ALL
