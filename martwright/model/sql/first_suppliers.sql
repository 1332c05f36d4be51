-- The first record of each supplier.
SELECT DISTINCT ON (supplier_name, supplier_city) *
FROM $typed_sales WHERE supplier_name IS NOT NULL ORDER BY arrival_no
