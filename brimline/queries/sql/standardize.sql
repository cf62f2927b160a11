WITH inputs AS (
    SELECT outlet_id, outlet_size_encoded AS z_size, outlet_cooler_count AS z_coolers,
        geo_outlet_density_2km AS z_density, txn_avg_sku_diversity AS z_sku_diversity,
        poi_total AS z_poi_total, COLUMNS('^outlet_(type_.*)')::INT AS 'z_\1'
    FROM feature_matrix
)
SELECT outlet_id, coalesce((COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ())
    / nullif(stddev_pop(COLUMNS('^z_.*')) OVER (), 0), 0) AS '\0'
FROM inputs
