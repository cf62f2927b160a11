SELECT timezone('UTC', received_at)::DATE AS received_day,
    coalesce(d.distributor_id, 'unknown') AS distributor_id, count(*) AS total_rows,
    count(dq_failure_reason) AS rejected_rows, rejected_rows / total_rows AS reject_rate
FROM checked_transactions t LEFT JOIN distributors d ON d.distributor_id = t.distributor_id
WHERE row_id IS NOT NULL
GROUP BY 1, 2
