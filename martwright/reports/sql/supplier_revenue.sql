WITH totals AS (
    SELECT
        supplier_id,
        supplier_name,
        city,
        count(DISTINCT product_id) AS products,
        count(sale_id) AS sales_count,
        CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM wh_supplier LEFT JOIN wh_product USING (supplier_id) LEFT JOIN wh_fact USING (product_id)
    GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / CAST(nullif(sum(revenue) OVER (), 0) AS DOUBLE) AS share
FROM totals
