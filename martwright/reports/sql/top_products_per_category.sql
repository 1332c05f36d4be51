SELECT
    year,
    category_name,
    CAST(row_number() OVER (
        PARTITION BY year, category_name
        ORDER BY coalesce(sum(sale_total_price), 0) DESC, product_name, brand
    ) AS INTEGER) AS position,
    product_name,
    brand,
    CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue
FROM $filed_sales JOIN wh_date USING (date_id)
GROUP BY year, category_name, product_name, brand
QUALIFY position <= 5
