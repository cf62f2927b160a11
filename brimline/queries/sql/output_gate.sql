WITH seen AS (
    SELECT count(*) AS listed, count(*) - count(DISTINCT outlet_id) AS repeats,
        2 * count(*) - count(outlet_id) - count(maximum_monthly_liters) AS gaps,
        min(maximum_monthly_liters) AS low, max(maximum_monthly_liters) AS high,
        avg(maximum_monthly_liters) AS mean,
        count(*) FILTER (NOT regexp_full_match(outlet_id, 'OUT_\d{5,}')) AS malformed,
        avg((maximum_monthly_liters >= txn_avg_monthly_volume - 1e-6)::INT) AS covered,
        (SELECT count(DISTINCT outlet_id) FROM clean_outlets) AS expected
    FROM complete_predictions LEFT JOIN filled_history USING (outlet_id)
)
SELECT
    unnest(['row_count', 'required_columns', 'unique_ids', 'no_nulls', 'min_positive',
        'max_plausible', 'mean_plausible', 'id_format', 'above_history']) AS check_name,
    unnest([listed, 0, repeats, gaps, low, high, mean, malformed, covered]) AS observed,
    unnest([listed = expected, TRUE, repeats = 0, gaps = 0, low > 0, high < 50000, mean > 50,
        malformed = 0, covered >= 0.95]) IS TRUE AS passed
FROM seen
