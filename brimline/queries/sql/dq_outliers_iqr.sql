WITH quartiles AS (
    SELECT row_id, volume_liters, quantile_cont(volume_liters, [0.25, 0.75]) OVER () AS q
    FROM outlet_transactions
    WHERE volume_liters::TEXT <> 'nan'
)
SELECT row_id, volume_liters, q[1] - 3 * (q[2] - q[1]) AS lower_fence,
    q[2] + 3 * (q[2] - q[1]) AS upper_fence,
    printf('IQR outlier: volume_liters outside [%.2f, %.2f]', lower_fence, upper_fence)
        AS dq_failure_reason
FROM quartiles
WHERE volume_liters NOT BETWEEN lower_fence AND upper_fence
