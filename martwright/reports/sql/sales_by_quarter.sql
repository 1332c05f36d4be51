SELECT
    year,
    quarter,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM wh_fact JOIN wh_date USING (date_id)
GROUP BY ALL
ORDER BY ALL
