WITH outside (row_id, column_name, bad_value, bounds) AS (
    SELECT row_id, 'txn_year', txn_year, '[2023, 2025]'
    FROM outlet_transactions WHERE txn_year NOT BETWEEN 2023 AND 2025
    UNION ALL
    SELECT row_id, 'txn_month', txn_month, '[1, 12]'
    FROM outlet_transactions WHERE txn_month NOT BETWEEN 1 AND 12
    UNION ALL
    SELECT row_id, 'volume_liters', volume_liters, '[0, None]'
    FROM outlet_transactions WHERE volume_liters < 0
)
SELECT * EXCLUDE (bounds),
    'Range violation: ' || column_name || ' not in ' || bounds AS dq_failure_reason
FROM outside
