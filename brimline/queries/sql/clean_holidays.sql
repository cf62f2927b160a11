WITH parsed AS (
    SELECT * REPLACE (timezone('UTC', CASE
        WHEN regexp_full_match(holiday_date, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?|\d\d?/\d\d?/\d{4}')
        THEN try_strptime(holiday_date, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ', '%m/%d/%Y'])
    END) AS holiday_date)
    FROM holiday_list
), inspected AS (
    SELECT *, concat_ws(', ',
        if(holiday_date IS NULL, '''holiday_date''', NULL),
        if(coalesce(lower(holiday_name), '') SIMILAR TO '[\t-\r\x85\pZ]*|nan',
            '''holiday_name''', NULL),
        if(coalesce(lower(holiday_type), '') SIMILAR TO '[\t-\r\x85\pZ]*|nan',
            '''holiday_type''', NULL)
    ) AS gaps
    FROM parsed
)
SELECT * EXCLUDE (gaps),
    CASE
        WHEN gaps <> '' THEN 'Null/empty in: [' || gaps || ']'
        WHEN row_id > min(row_id) OVER (PARTITION BY holiday_date, holiday_name, holiday_type)
            THEN 'Duplicate on key: [''holiday_date'', ''holiday_name'', ''holiday_type'']'
    END AS dq_failure_reason
FROM inspected
