WITH calendar AS (
    SELECT outlet_id, unnest(generate_series(min(time_idx), 36)) AS time_idx
    FROM monthly_rollup GROUP BY outlet_id
), empty_months AS (
    SELECT *, time_idx - row_number() OVER (PARTITION BY outlet_id ORDER BY time_idx) AS spell
    FROM calendar ANTI JOIN monthly_rollup USING (outlet_id, time_idx)
)
SELECT outlet_id, min(time_idx)::INT AS gap_start, count(*)::INT AS gap_months,
    max(time_idx) < 36 AS resumed, distributor_id,
    count(*) * txn_avg_monthly_volume AS missed_liters
FROM empty_months
JOIN dominant_distributor USING (outlet_id)
JOIN history_stats USING (outlet_id)
GROUP BY outlet_id, spell, distributor_id, txn_avg_monthly_volume
