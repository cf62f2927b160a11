SELECT dataset AS dq_source_dataset, row_id, dq_failure_reason
FROM row_outcomes
WHERE dq_failure_reason IS NOT NULL
