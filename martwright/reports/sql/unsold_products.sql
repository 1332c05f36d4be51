WITH sales AS (SELECT product_id, full_date FROM wh_fact JOIN wh_date USING (date_id))
SELECT
    product_id,
    product_name,
    brand,
    max(full_date) AS last_sold,
    CAST(CAST(price AS DECIMAL(20, 2)) * quantity AS DECIMAL(20, 2)) AS stock_value
FROM wh_product LEFT JOIN sales USING (product_id)
GROUP BY ALL
HAVING last_sold IS NULL OR last_sold < (SELECT max(full_date) FROM sales) - 364
