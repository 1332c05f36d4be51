SELECT
    store_name,
    store_city AS city,
    sale_date AS full_date,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue,
    count(*) FILTER (WHERE CAST(landed_at AS DATE) - sale_date > 30) AS late_sales
FROM $typed_sales
WHERE store_name IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
