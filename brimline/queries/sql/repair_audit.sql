WITH steps AS (
    SELECT row_id, r.dq_failure_reason IS NOT NULL AS rejected,
        unnest(['trim_id', 'trim_size', 'trim_type', 'fix_type', 'size_case', 'impute_size'])
            AS repair_name,
        unnest([raw_id, raw_size, raw_type, stripped_type, stripped_size, cased_size]) AS old_value,
        unnest([r.outlet_id, stripped_size, stripped_type, r.outlet_type, cased_size, outlet_size])
            AS new_value
    FROM repaired_outlets r JOIN clean_outlets USING (row_id)
)
SELECT 'outlet_master' AS dataset, row_id, repair_name, old_value, new_value, rejected
FROM steps
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT 'outlet_coordinates', row_id, 'swap', NULL, NULL, dq_failure_reason IS NOT NULL
FROM outlet_coordinates raw JOIN clean_coordinates USING (row_id)
WHERE if(raw.latitude::TEXT = 'nan', NULL, raw.latitude) > 50
