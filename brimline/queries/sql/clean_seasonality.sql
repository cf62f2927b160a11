WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(distributor_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS distributor_id,
        regexp_replace(seasonality_index, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS seasonality_index)
    FROM distributor_seasonality
), inspected AS (
    SELECT *, concat_ws(', ',
        if(coalesce(lower(distributor_id), '') IN ('', 'nan'), '''distributor_id''', NULL),
        if(season_year IS NULL, '''season_year''', NULL),
        if(season_month IS NULL, '''season_month''', NULL),
        if(coalesce(lower(seasonality_index), '') IN ('', 'nan'), '''seasonality_index''', NULL)
    ) AS gaps
    FROM stripped
)
SELECT * EXCLUDE (gaps),
    CASE
        WHEN gaps <> '' THEN 'Null/empty in: [' || gaps || ']'
        WHEN distributor_id NOT IN (SELECT distributor_id FROM distributors)
            THEN 'Referential integrity: invalid distributor_id'
        WHEN season_year NOT BETWEEN 2023 AND 2026
            THEN 'Range violation: season_year not in [2023, 2026]'
        WHEN season_month NOT BETWEEN 1 AND 12 THEN 'Range violation: season_month not in [1, 12]'
    END AS dq_failure_reason
FROM inspected
