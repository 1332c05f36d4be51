SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS level,
    year,
    quarter,
    month,
    count(*) AS sales_count,
    CAST(sum(sale_quantity) AS BIGINT) AS units,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue,
    count(DISTINCT customer_id) AS customers
FROM wh_fact JOIN wh_date USING (date_id)
GROUP BY ROLLUP (year, quarter, month)
HAVING sales_count > 0
