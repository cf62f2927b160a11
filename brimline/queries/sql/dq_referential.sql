WITH unknown AS (
    SELECT row_id, 'outlet_id' AS column_name, outlet_id AS bad_value
    FROM outlet_transactions ANTI JOIN outlet_master USING (outlet_id)
    UNION ALL
    SELECT row_id, 'distributor_id', distributor_id
    FROM outlet_transactions ANTI JOIN distributors USING (distributor_id)
)
SELECT *, 'Referential integrity: invalid ' || column_name AS dq_failure_reason FROM unknown
