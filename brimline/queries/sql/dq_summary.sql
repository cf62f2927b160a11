WITH orders (dataset, reasons) AS (VALUES
    ('outlet_master', ['Duplicate%', 'Format%', 'Range%']),
    ('outlet_coordinates', ['Duplicate%', 'Referential%', 'Consistency%', 'Range%latitude%',
        'Range%longitude%']),
    ('transactions', ['Null%', 'Format%outlet%', 'Format%sku%', 'Referential%outlet%',
        'Referential%distributor%', 'Range%year%', 'Range%month%', 'Range%volume%',
            'Consistency%']),
    ('seasonality', ['Null%', 'Referential%', 'Range%year%', 'Range%month%']),
    ('holidays', ['Null%', 'Duplicate%'])
), checks AS (
    SELECT dataset, unnest(reasons) AS reason, generate_subscripts(reasons, 1)::INT AS check_no
    FROM orders
), stops AS (
    SELECT o.dataset, coalesce(check_no, 99) AS stopped_at
    FROM row_outcomes o LEFT JOIN checks c ON o.dataset = c.dataset
        AND dq_failure_reason LIKE reason
)
SELECT dataset, check_no, replace(lower(split_part(reason, '%', 1)), 'null', 'missing')
    AS check_kind,
    count(*) FILTER (stopped_at >= check_no) AS rows_in,
    count(*) FILTER (stopped_at = check_no) AS rows_failed,
    count(*) FILTER (stopped_at > check_no) AS rows_passed
FROM checks LEFT JOIN stops USING (dataset)
GROUP BY dataset, check_no, reason
