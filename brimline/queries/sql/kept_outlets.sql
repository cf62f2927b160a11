SELECT * EXCLUDE (dq_failure_reason) FROM clean_outlets WHERE dq_failure_reason IS NULL
