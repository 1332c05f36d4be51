-- The first record of each sale day.
SELECT DISTINCT ON (sale_date) * FROM $typed_sales WHERE sale_date IS NOT NULL ORDER BY arrival_no
