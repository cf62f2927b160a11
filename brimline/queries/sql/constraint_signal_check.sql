WITH months AS (
    SELECT *, quantile_cont(monthly_volume, 0.9) OVER (PARTITION BY outlet_id) AS top
    FROM monthly_rollup
), plateaus AS (
    SELECT outlet_id,
        count(*) FILTER (abs(monthly_volume / top - 1) <= 0.03) >= greatest(4, count(*) / 5) AS seen
    FROM months
    GROUP BY outlet_id
)
SELECT cv < 0.3 AS low_variation, top_ratio > 0.9 AS flat_top, count(*) AS outlets,
    count(*) FILTER (seen) AS outlets_with_plateau, avg(seen::INT) AS plateau_share
FROM constraint_flags JOIN plateaus USING (outlet_id)
WHERE months_active >= 6
GROUP BY 1, 2
