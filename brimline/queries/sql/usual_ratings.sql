-- Each distributor's commonest rating of each month of the year, and its factor.
SELECT distributor_id, season_month, seasonality_index,
    CASE seasonality_index WHEN 'Favorable' THEN 1.15 WHEN 'Un-Favorable' THEN 0.85 ELSE 1 END::DOUBLE
        AS factor
FROM clean_seasonality
WHERE dq_failure_reason IS NULL
GROUP BY distributor_id, season_month, seasonality_index
QUALIFY row_number() OVER (
    PARTITION BY distributor_id, season_month ORDER BY count(*) DESC, seasonality_index) = 1
