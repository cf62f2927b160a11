WITH months AS (
    SELECT *, unnest(range(1, 13))::INT AS season_month
    FROM rule_based_potential
    JOIN filled_history USING (outlet_id)
    JOIN dominant_distributor USING (outlet_id)
)
SELECT outlet_id, season_month AS target_month, coalesce(r.factor, 1) AS factor,
    round_even(greatest(raw_potential * coalesce(r.factor, 1), txn_avg_monthly_volume) * 100, 0) / 100
        AS maximum_monthly_liters
FROM months LEFT JOIN usual_ratings r USING (distributor_id, season_month)
