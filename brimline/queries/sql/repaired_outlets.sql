-- Every roster row with its value after each repair, and its first failure.
WITH stripped AS (
    SELECT row_id, cooler_count, received_at,
        outlet_id AS raw_id, outlet_size AS raw_size, outlet_type AS raw_type,
        regexp_replace(outlet_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS outlet_id,
        regexp_replace(outlet_size, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_size,
        regexp_replace(outlet_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_type
    FROM outlet_master
)
SELECT *,
    array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(stripped_size), ' ')], ' ')
        AS cased_size,
    CASE stripped_type WHEN 'Bakry' THEN 'Bakery' WHEN 'Grocry' THEN 'Grocery'
        ELSE stripped_type END AS outlet_type,
    CASE
        WHEN row_number() OVER (PARTITION BY outlet_id ORDER BY row_id) > 1
            THEN 'Duplicate on key: [''outlet_id'']'
        WHEN regexp_full_match(outlet_id, 'OUT_\d{5,}') IS NOT TRUE
            THEN 'Format violation: outlet_id !~ OUT_\d{5,}'
        WHEN cooler_count NOT BETWEEN 0 AND 20 THEN 'Range violation: cooler_count not in [0, 20]'
    END AS dq_failure_reason
FROM stripped
