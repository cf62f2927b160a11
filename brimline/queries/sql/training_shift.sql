WITH inputs AS (
    SELECT f.* EXCLUDE (outlet_id, distributor_id, txn_total_volume_all, txn_max_monthly_volume,
        txn_p90_monthly_volume, txn_p95_monthly_volume), is_constrained
    FROM feature_matrix f JOIN constraint_flags USING (outlet_id)
), cells AS (
    UNPIVOT (SELECT is_constrained, COLUMNS(* EXCLUDE is_constrained)::DOUBLE FROM inputs)
    ON COLUMNS(* EXCLUDE is_constrained) INTO NAME feature VALUE x
), distances AS (
    SELECT feature, abs(avg((c.x <= p.x + 1e-9)::INT) FILTER (is_constrained)
        - avg((c.x <= p.x + 1e-9)::INT) FILTER (NOT is_constrained)) AS distance
    FROM (SELECT DISTINCT feature, x FROM cells) p JOIN cells c USING (feature)
    GROUP BY feature, p.x
), ranged AS (
    SELECT *, x < min(x) FILTER (NOT is_constrained) OVER own - 1e-9
        OR x > max(x) FILTER (NOT is_constrained) OVER own + 1e-9 AS outside
    FROM cells WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (NOT is_constrained) AS training_outlets,
    count(*) FILTER (is_constrained) AS constrained_outlets,
    avg(x) FILTER (NOT is_constrained) AS training_mean,
    avg(x) FILTER (is_constrained) AS constrained_mean,
    (SELECT max(distance) FROM distances d WHERE d.feature = ranged.feature) AS ks_distance,
    (sum(outside::INT) FILTER (is_constrained))::BIGINT AS outside_range
FROM ranged GROUP BY feature
