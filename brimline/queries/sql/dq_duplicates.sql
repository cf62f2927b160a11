SELECT row_id, count(*) OVER same AS copies, row_id > min(row_id) OVER same AS fails_keep_first,
    row_id < max(row_id) OVER same AS fails_keep_last,
    'Duplicate on key: [''outlet_id'', ''txn_year'', ''txn_month'', ''sku_id'']'
        AS dq_failure_reason
FROM outlet_transactions
WINDOW same AS (PARTITION BY outlet_id, txn_year, txn_month, sku_id)
QUALIFY copies > 1
