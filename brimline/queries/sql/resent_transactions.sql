SELECT row_id, min(row_id) OVER (PARTITION BY outlet_id, txn_year, txn_month, distributor_id,
    sku_id,
    if(volume_liters::TEXT = 'nan', NULL, volume_liters),
        if(total_bill_value::TEXT = 'nan', NULL, total_bill_value)) AS first_row_id
FROM outlet_transactions
QUALIFY row_id > first_row_id
