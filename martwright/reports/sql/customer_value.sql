WITH customers AS (
    SELECT
        customer_id,
        email,
        min(full_date) AS first_purchase,
        max(full_date) AS last_purchase,
        count(sale_id) AS sales_count,
        count(DISTINCT full_date) AS active_days,
        CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM wh_customer LEFT JOIN (FROM wh_fact JOIN wh_date USING (date_id)) USING (customer_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM customers
