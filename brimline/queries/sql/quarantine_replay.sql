WITH roster_then AS (
    SELECT outlet_id
    FROM repaired_outlets
    WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY row_id) = 1
        AND coalesce(cooler_count, 0) BETWEEN 0 AND 20
)
SELECT row_id, outlet_id, dq_failure_reason IS NULL AS released, dq_failure_reason
FROM checked_transactions ANTI JOIN roster_then USING (outlet_id)
WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND form_failure IS NULL
