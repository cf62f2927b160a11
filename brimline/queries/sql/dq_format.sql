WITH cells AS (
    SELECT row_id, unnest(['outlet_id', 'sku_id']) AS column_name,
        unnest([outlet_id, sku_id]) AS bad_value, unnest(['OUT_\d{5,}', 'SKU_\d{2}']) AS shape
    FROM outlet_transactions
)
SELECT * EXCLUDE (shape), 'Format violation: ' || column_name || ' !~ ' || shape AS dq_failure_reason
FROM cells
WHERE regexp_full_match(bad_value, shape) IS NOT TRUE
