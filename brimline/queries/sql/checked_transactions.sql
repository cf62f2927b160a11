-- The transactions of the table and of the delivered files, stripped, with their first failure.
WITH raw AS (
    SELECT * FROM outlet_transactions UNION ALL BY NAME SELECT * FROM csv_scan
), stripped AS (
    SELECT * REPLACE (
        regexp_replace(outlet_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS outlet_id,
        regexp_replace(distributor_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS distributor_id,
        regexp_replace(sku_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS sku_id,
        if(volume_liters::TEXT = 'nan', NULL, volume_liters) AS volume_liters,
        if(total_bill_value::TEXT = 'nan', NULL, total_bill_value) AS total_bill_value)
    FROM raw
), inspected AS (
    SELECT *, concat_ws(', ',
        if(coalesce(lower(outlet_id), '') IN ('', 'nan'), '''outlet_id''', NULL),
        if(txn_year IS NULL, '''txn_year''', NULL),
        if(txn_month IS NULL, '''txn_month''', NULL),
        if(coalesce(lower(distributor_id), '') IN ('', 'nan'), '''distributor_id''', NULL),
        if(coalesce(lower(sku_id), '') IN ('', 'nan'), '''sku_id''', NULL),
        if(volume_liters IS NULL, '''volume_liters''', NULL),
        if(total_bill_value IS NULL, '''total_bill_value''', NULL)) AS gaps
    FROM stripped
)
SELECT *,
    CASE
        WHEN gaps <> '' THEN 'Null/empty in: [' || gaps || ']'
        WHEN NOT regexp_full_match(outlet_id, 'OUT_\d{5,}')
            THEN 'Format violation: outlet_id !~ OUT_\d{5,}'
        WHEN NOT regexp_full_match(sku_id, 'SKU_\d{2}') THEN 'Format violation: sku_id !~ SKU_\d{2}'
    END AS form_failure,
    CASE
        WHEN form_failure IS NOT NULL THEN form_failure
        WHEN outlet_id NOT IN (SELECT outlet_id FROM kept_outlets)
            THEN 'Referential integrity: invalid outlet_id'
        WHEN distributor_id NOT IN (SELECT distributor_id FROM distributors)
            THEN 'Referential integrity: invalid distributor_id'
        WHEN txn_year NOT BETWEEN 2023 AND 2025 THEN 'Range violation: txn_year not in [2023, 2025]'
        WHEN txn_month NOT BETWEEN 1 AND 12 THEN 'Range violation: txn_month not in [1, 12]'
        WHEN volume_liters < 0 THEN 'Range violation: volume_liters not in [0, None]'
        WHEN volume_liters = 0 THEN 'Consistency: Zero volume (ghost entry)'
    END AS dq_failure_reason
FROM inspected
