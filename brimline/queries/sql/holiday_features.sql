SELECT count(*) AS jan_rows, count(DISTINCT year(timezone('UTC', holiday_date))) AS jan_years,
    round_even(jan_rows / greatest(jan_years, 1), 0)::INT AS cal_holidays_jan,
    round_even(count(*) FILTER (holiday_type = 'Poya Day') / greatest(jan_years, 1), 0)::INT
        AS cal_poya_days_jan
FROM clean_holidays
WHERE dq_failure_reason IS NULL AND month(timezone('UTC', holiday_date)) = 1
