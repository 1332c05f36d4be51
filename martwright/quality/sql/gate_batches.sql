SELECT
    file_no,
    count(*) AS row_count,
    count(bad.arrival_no) AS bad_rows,
    bad_rows = 0 AS accepted,
    if(accepted, row_count, 0) AS rows_published
FROM staged_sales
LEFT JOIN (SELECT DISTINCT arrival_no FROM $value_faults) AS bad USING (arrival_no)
GROUP BY file_no
