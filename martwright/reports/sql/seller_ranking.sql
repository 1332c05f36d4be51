WITH sellers AS (
    SELECT
        seller_id,
        email,
        country,
        count(*) AS sales_count,
        count(DISTINCT customer_id) AS customers,
        CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue,
        CAST(sum(sale_total_price) AS DOUBLE) / count(sale_total_price) AS average_sale
    FROM wh_seller JOIN wh_fact USING (seller_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS country_rank FROM sellers
