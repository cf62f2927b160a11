SELECT file_name, count(*) AS data_lines, count(*) - count(dq_failure_reason) AS clean_rows,
    count(dq_failure_reason) AS rejected_rows,
    sum(if(dq_failure_reason IS NULL, volume_liters, 0)) AS clean_liters
FROM csv_to_silver
GROUP BY file_name
