WITH amounts AS (
    SELECT row_id, if(volume_liters::TEXT = 'nan', NULL, volume_liters) AS volume_liters,
        if(total_bill_value::TEXT = 'nan', NULL, total_bill_value) AS total_bill_value
    FROM outlet_transactions
)
SELECT *, 'Consistency: Volume and bill differ in sign' AS dq_failure_reason
FROM amounts
WHERE (sign(volume_liters) = sign(total_bill_value)) IS NOT TRUE
