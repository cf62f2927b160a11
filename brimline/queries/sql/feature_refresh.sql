WITH changes AS (
    SELECT outlet_id, CASE
        WHEN min(received_at) >= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'inserted'
        WHEN max(received_at) >= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'updated'
        ELSE 'unchanged' END AS change_kind
    FROM kept_transactions
    GROUP BY outlet_id
)
SELECT * FROM changes JOIN transaction_features USING (outlet_id)
