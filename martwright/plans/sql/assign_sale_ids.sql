SELECT
    arrival_no,
    (SELECT coalesce(max(sale_id), 0) FROM wh_fact) + row_number() OVER (ORDER BY arrival_no)
        AS sale_id
FROM staged_sales
