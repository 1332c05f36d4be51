-- The first record of each product that gives its category and its supplier.
SELECT DISTINCT ON (product_name, product_brand) *
FROM $typed_sales
WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND supplier_name IS NOT NULL
ORDER BY arrival_no
