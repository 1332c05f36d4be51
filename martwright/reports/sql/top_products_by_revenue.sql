WITH totals AS (
    SELECT product_name, brand, CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS total_revenue
    FROM wh_fact JOIN wh_product USING (product_id)
    GROUP BY ALL
)
SELECT CAST(row_number() OVER best_first AS INTEGER) AS position, *
FROM totals
WINDOW best_first AS (ORDER BY total_revenue DESC NULLS FIRST, product_name, brand)
QUALIFY position <= 5
