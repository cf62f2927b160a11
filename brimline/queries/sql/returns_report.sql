SELECT distributor_id, txn_year, txn_month,
    sum(greatest(volume_liters, 0)) AS gross_liters,
    sum(greatest(-volume_liters, 0)) AS returned_liters,
    count(*) FILTER (volume_liters < 0) AS return_rows,
    count(*) FILTER (volume_liters = 0) AS ghost_rows,
    returned_liters / nullif(gross_liters, 0) AS return_rate
FROM clean_transactions
WHERE dq_failure_reason IS NULL OR regexp_matches(dq_failure_reason, 'volume_liters not in|ghost')
GROUP BY distributor_id, txn_year, txn_month
