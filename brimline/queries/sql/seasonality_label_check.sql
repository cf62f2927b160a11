WITH ratings AS (
    SELECT distributor_id, season_year AS txn_year, season_month AS txn_month, seasonality_index
    FROM clean_seasonality
    WHERE dq_failure_reason IS NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY distributor_id, season_year, season_month
        ORDER BY count(*) DESC, seasonality_index) = 1
)
SELECT seasonality_index, count(*) AS outlet_months,
    avg(monthly_volume / txn_avg_monthly_volume) AS observed_factor,
    CASE seasonality_index WHEN 'Favorable' THEN 1.15 WHEN 'Un-Favorable' THEN 0.85 ELSE 1 END::DOUBLE
        AS assumed_factor
FROM monthly_rollup
JOIN transaction_features USING (outlet_id)
JOIN ratings USING (distributor_id, txn_year, txn_month)
GROUP BY seasonality_index
