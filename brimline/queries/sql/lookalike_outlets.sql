WITH points AS (
    SELECT outlet_id, is_constrained, months_active, txn_p95_monthly_volume AS p95,
        [z_size, z_coolers, z_density, z_sku_diversity, z_poi_total, z_type_bakery, z_type_eatery,
        z_type_grocery, z_type_hotel, z_type_kiosk, z_type_pharmacy, z_type_smmt] AS point
    FROM standardize JOIN constraint_flags USING (outlet_id) JOIN feature_matrix USING (outlet_id)
), pairs AS (
    SELECT own.outlet_id, other.outlet_id AS lookalike_id, own.p95, other.p95 AS lookalike_p95,
        list_distance(own.point, other.point) AS distance
    FROM points own, points other
    WHERE own.is_constrained AND NOT other.is_constrained AND other.months_active >= 6
), tiers AS (
    SELECT *, min(distance) OVER (
        PARTITION BY outlet_id ORDER BY distance RANGE BETWEEN 1e-9 PRECEDING AND CURRENT ROW
    ) AS tier
    FROM pairs
)
SELECT outlet_id,
    row_number() OVER (PARTITION BY outlet_id ORDER BY tier, lookalike_id)::INT AS lookalike_rank,
    lookalike_id, distance, p95, lookalike_p95
FROM tiers QUALIFY lookalike_rank <= 10
