WITH first_pass AS (
    SELECT row_id, volume_liters, CASE
        WHEN dq_failure_reason IS NOT NULL THEN 'invalid'
        WHEN row_id > min(row_id) OVER (
            PARTITION BY dq_failure_reason, outlet_id, txn_year, txn_month, sku_id) THEN 'duplicate'
    END AS early
    FROM clean_transactions
), quartiles AS (
    SELECT quantile_cont(volume_liters, 0.25) AS q1, quantile_cont(volume_liters, 0.75) AS q3
    FROM first_pass
    WHERE early IS NULL
)
SELECT row_id, coalesce(early,
    if(volume_liters BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1), 'kept', 'outlier'))
        AS outcome
FROM first_pass, quartiles
