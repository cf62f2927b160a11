SELECT row_id, 'Null/empty in: [' || concat_ws(', ',
    if(coalesce(lower(outlet_id), '') SIMILAR TO '[\t-\r\x85\pZ]*|nan', '''outlet_id''', NULL),
    if(txn_year IS NULL, '''txn_year''', NULL),
    if(txn_month IS NULL, '''txn_month''', NULL),
    if(coalesce(lower(distributor_id), '') SIMILAR TO '[\t-\r\x85\pZ]*|nan',
        '''distributor_id''', NULL),
    if(coalesce(lower(sku_id), '') SIMILAR TO '[\t-\r\x85\pZ]*|nan', '''sku_id''', NULL),
    if(coalesce(volume_liters::TEXT, 'nan') = 'nan', '''volume_liters''', NULL),
    if(coalesce(total_bill_value::TEXT, 'nan') = 'nan', '''total_bill_value''', NULL)
) || ']' AS dq_failure_reason
FROM outlet_transactions
WHERE dq_failure_reason <> 'Null/empty in: []'
