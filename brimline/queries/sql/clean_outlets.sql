WITH usual AS (
    SELECT outlet_type, cased_size AS usual_size
    FROM repaired_outlets
    WHERE dq_failure_reason IS NULL AND cased_size IS NOT NULL
    GROUP BY outlet_type, cased_size
    QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, cased_size) = 1
)
SELECT row_id, outlet_id,
    coalesce(cased_size, CASE WHEN dq_failure_reason IS NULL THEN usual_size END) AS outlet_size,
    outlet_type, cooler_count, dq_failure_reason
FROM repaired_outlets LEFT JOIN usual USING (outlet_type)
