SELECT
    CAST(year(sale_date) AS INTEGER) AS year,
    CAST(quarter(sale_date) AS INTEGER) AS quarter,
    filed_category AS category_name,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM $loaded_sales
GROUP BY ALL
