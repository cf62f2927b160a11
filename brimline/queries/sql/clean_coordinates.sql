WITH numbers AS (
    SELECT row_id, outlet_id, if(latitude::TEXT = 'nan', NULL, latitude) AS a, if(longitude::TEXT = 'nan', NULL, longitude) AS b
    FROM outlet_coordinates
)
SELECT row_id, outlet_id, if(a > 50, b, a) AS latitude, if(a > 50, a, b) AS longitude,
    CASE
        WHEN row_number() OVER (PARTITION BY outlet_id ORDER BY row_id) > 1
            THEN 'Duplicate on key: [''outlet_id'']'
        WHEN (outlet_id IN (SELECT outlet_id FROM kept_outlets)) IS NOT TRUE
            THEN 'Referential integrity: invalid outlet_id'
        WHEN a = 0 AND b = 0 THEN 'Consistency: Zero coordinates (0,0)'
        WHEN latitude NOT BETWEEN 5.9 AND 9.9 THEN 'Range violation: latitude not in [5.9, 9.9]'
        WHEN longitude NOT BETWEEN 79.4 AND 82 THEN 'Range violation: longitude not in [79.4, 82.0]'
    END AS dq_failure_reason
FROM numbers
