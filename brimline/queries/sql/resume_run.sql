SELECT 'bronze' AS stage, 1 AS written_in_run, count(*) AS output_rows FROM row_outcomes
UNION ALL SELECT 'silver', 1, count(*) FROM row_outcomes WHERE dq_failure_reason IS NULL
UNION ALL SELECT 'external', 2, count(*) FROM kept_outlets
UNION ALL SELECT 'gold', 2, count(*) FROM kept_outlets
UNION ALL SELECT 'model', 2, count(DISTINCT outlet_id) FROM clean_outlets
UNION ALL SELECT 'gate', 2, 9
