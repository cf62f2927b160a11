WITH late AS (
    SELECT outlet_id, txn_year, txn_month, count(*) AS size, sum(volume_liters) AS liters
    FROM kept_transactions
    WHERE timezone('UTC', received_at) >= try(make_date(txn_year, txn_month, 16)) + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT m.*, coalesce(size, 0) AS late_rows, coalesce(liters, 0) AS late_liters
FROM monthly_rollup m LEFT JOIN late USING (outlet_id, txn_year, txn_month)
