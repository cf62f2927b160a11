-- Every clean outlet's history features, size and coolers, with 0 for what is missing.
SELECT outlet_id, coalesce(COLUMNS('^txn_.*'), 0) AS '\0',
    coalesce(outlet_cooler_count, 0) AS outlet_cooler_count, outlet_size_encoded
FROM outlet_attributes LEFT JOIN transaction_features USING (outlet_id)
