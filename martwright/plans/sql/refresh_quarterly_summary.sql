WITH sales AS (
    SELECT year, quarter, sale_total_price, false AS is_added
    FROM wh_fact JOIN wh_date USING (date_id)
    UNION ALL
    SELECT year(sale_date), quarter(sale_date), sale_total_price, true FROM $appended_sales
)
SELECT
    CAST(year AS INTEGER) AS year,
    CAST(quarter AS INTEGER) AS quarter,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue,
    count(*) FILTER (WHERE is_added) AS added_sales,
    if(bool_and(is_added), 'inserted', if(bool_or(is_added), 'updated', 'unchanged')) AS action
FROM sales
GROUP BY sales.year, sales.quarter
