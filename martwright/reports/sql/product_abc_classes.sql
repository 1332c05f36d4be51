WITH earning AS (
    SELECT product_id, CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
    FROM wh_fact JOIN wh_product USING (product_id)
    GROUP BY product_id
    HAVING revenue > 0
),
ranked AS (
    SELECT
        product_id,
        row_number() OVER best_first AS position,
        revenue,
        CAST(sum(revenue) OVER best_first AS DECIMAL(20, 2)) AS cumulative_revenue
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    *,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
