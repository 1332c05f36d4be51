-- The first record of each product category and kind of animal.
SELECT DISTINCT ON (product_category, pet_category) *
FROM $typed_sales WHERE product_category IS NOT NULL ORDER BY arrival_no
