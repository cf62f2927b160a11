SELECT * FROM checked_transactions WHERE row_id IS NOT NULL AND dq_failure_reason IS NULL
