SELECT outlet_id, txn_year, txn_month, (txn_year - 2023) * 12 + txn_month AS time_idx,
    sum(volume_liters) AS monthly_volume, sum(total_bill_value) AS monthly_bill,
    count(DISTINCT sku_id) AS sku_count
FROM kept_transactions
GROUP BY ALL
