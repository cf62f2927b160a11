SELECT row_id, outlet_id, txn_year, txn_month, distributor_id, sku_id, volume_liters,
    total_bill_value, dq_failure_reason
FROM checked_transactions
WHERE row_id IS NOT NULL
