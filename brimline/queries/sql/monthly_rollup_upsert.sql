WITH numbered AS (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1
        WHEN received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM kept_transactions
), spans AS (
    SELECT outlet_id, txn_year, txn_month, min(load_no) AS first_load, max(load_no) AS last_load
    FROM numbered
    GROUP BY ALL
)
SELECT * FROM monthly_rollup JOIN spans USING (outlet_id, txn_year, txn_month)
