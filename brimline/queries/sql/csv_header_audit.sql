WITH agreements (dataset, agreed) AS (VALUES
    ('transactions', ['Outlet_ID', 'Year', 'Month', 'Distributor_ID', 'SKU_ID', 'Volume_Liters',
        'Total_Bill_Value']),
    ('outlet_master', ['Outlet_ID', 'Outlet_Size', 'Outlet_Type', 'Cooler_Count']),
    ('outlet_coordinates', ['Outlet_ID', 'Latitude', 'Longitude']),
    ('seasonality', ['Distributor_ID', 'Year', 'Month', 'Seasonality_Index']),
    ('holidays', ['Date', 'Holiday_Name', 'Holiday_Type'])
), files AS (
    SELECT file_name, dataset, coalesce(any_value(pieces) FILTER (line_no = 1), []) AS titles
    FROM delivered_lines
    GROUP BY ALL
), counts AS (
    SELECT file_name, count(*) AS lines,
        count(*) FILTER (len(header) IS DISTINCT FROM len(field_values)) AS ragged
    FROM bronze_ingest
    GROUP BY ALL
)
SELECT file_name, dataset,
    list_sort([t FOR t IN agreed IF NOT list_contains(titles, t)]) AS missing_columns,
    list_sort(list_distinct([t FOR t IN titles IF NOT list_contains(agreed, t)])) AS extra_columns,
    coalesce(lines, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines,
    list_has_all(titles, agreed) AS loadable
FROM files JOIN agreements USING (dataset) LEFT JOIN counts USING (file_name)
