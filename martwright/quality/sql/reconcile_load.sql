SELECT
    CASE
        WHEN sale.sale_date IS NULL THEN 'no_date'
        WHEN sale.customer_email IS NULL THEN 'no_customer'
        WHEN sale.seller_email IS NULL THEN 'no_seller'
        WHEN product.product_name IS NULL THEN 'no_product'
        WHEN sale.store_name IS NULL THEN 'no_store'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count,
    CAST(sum(sale.sale_total_price) AS DECIMAL(20, 2)) AS amount
FROM $typed_sales AS sale
LEFT JOIN $first_products AS product
    ON product.product_name = sale.product_name
    AND product.product_brand IS NOT DISTINCT FROM sale.product_brand
GROUP BY outcome
