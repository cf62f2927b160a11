WITH picked AS (
    SELECT file_name, line_no, len(header) IS DISTINCT FROM len(field_values) AS malformed, [
        if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None'),
            NULL, cell)
        FOR cell IN [
            field_values[list_position(header, title)]
            FOR title IN ['Outlet_ID', 'Year', 'Month', 'Distributor_ID', 'SKU_ID', 'Volume_Liters',
                'Total_Bill_Value']]
    ] AS cells
    FROM bronze_ingest
    WHERE dataset = 'transactions'
), typed AS (
    SELECT *, [
        if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            try_cast(cell AS DOUBLE), NULL)
        FOR cell IN cells
    ] AS numbers
    FROM picked
)
SELECT file_name, line_no, cells[1] AS outlet_id,
    if(numbers[2] = floor(numbers[2]), try_cast(numbers[2] AS INT), NULL) AS txn_year,
    if(numbers[3] = floor(numbers[3]), try_cast(numbers[3] AS INT), NULL) AS txn_month,
    cells[4] AS distributor_id, cells[5] AS sku_id,
    numbers[6] AS volume_liters, numbers[7] AS total_bill_value, malformed
FROM typed
