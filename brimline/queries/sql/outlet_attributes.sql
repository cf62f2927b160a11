SELECT outlet_id, cooler_count AS outlet_cooler_count,
    coalesce(list_position(['Small', 'Medium', 'Large', 'Extra Large'], outlet_size), 1)
        AS outlet_size_encoded,
    outlet_type IS NOT DISTINCT FROM 'Bakery' AS outlet_type_bakery,
    outlet_type IS NOT DISTINCT FROM 'Eatery' AS outlet_type_eatery,
    outlet_type IS NOT DISTINCT FROM 'Grocery' AS outlet_type_grocery,
    outlet_type IS NOT DISTINCT FROM 'Hotel' AS outlet_type_hotel,
    outlet_type IS NOT DISTINCT FROM 'Kiosk' AS outlet_type_kiosk,
    outlet_type IS NOT DISTINCT FROM 'Pharmacy' AS outlet_type_pharmacy,
    outlet_type IS NOT DISTINCT FROM 'SMMT' AS outlet_type_smmt
FROM kept_outlets
