WITH cells AS (
    SELECT row_id, unnest(['outlet_id', 'distributor_id', 'sku_id']) AS column_name,
        unnest([outlet_id, distributor_id, sku_id]) AS raw_value
    FROM outlet_transactions
)
SELECT *, regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_value
FROM cells
WHERE trimmed_value <> raw_value
