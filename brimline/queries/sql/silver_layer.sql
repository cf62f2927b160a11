SELECT scope AS dataset, count(row_id) AS input_rows,
    count(row_id) - count(dq_failure_reason) AS clean_rows, count(dq_failure_reason)
        AS rejected_rows
FROM unnest(['outlet_master', 'outlet_coordinates', 'transactions', 'seasonality', 'holidays',
    'total'])
    AS scopes (scope)
LEFT JOIN row_outcomes ON scope IN (dataset, 'total')
GROUP BY scope
