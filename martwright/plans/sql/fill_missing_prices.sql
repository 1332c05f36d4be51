WITH dated AS (SELECT * FROM $typed_sales WHERE product_name IS NOT NULL AND sale_date IS NOT NULL)
SELECT DISTINCT ON (gap.arrival_no)
    gap.arrival_no,
    gap.sale_date AS full_date,
    priced.product_price AS price,
    priced.sale_date AS price_date,
    priced.arrival_no AS source_arrival_no
FROM dated AS gap
LEFT JOIN dated AS priced
    ON priced.product_name = gap.product_name
    AND priced.product_brand IS NOT DISTINCT FROM gap.product_brand
    AND priced.sale_date <= gap.sale_date
    AND priced.product_price IS NOT NULL
WHERE gap.product_price IS NULL
ORDER BY priced.sale_date DESC, priced.arrival_no DESC
