SELECT 'outlet_master' AS dataset, row_id, dq_failure_reason FROM clean_outlets
UNION ALL SELECT 'outlet_coordinates', row_id, dq_failure_reason FROM clean_coordinates
UNION ALL SELECT 'transactions', row_id, dq_failure_reason FROM clean_transactions
UNION ALL SELECT 'seasonality', row_id, dq_failure_reason FROM clean_seasonality
UNION ALL SELECT 'holidays', row_id, dq_failure_reason FROM clean_holidays
