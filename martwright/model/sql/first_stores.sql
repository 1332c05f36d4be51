-- The first record of each store.
SELECT DISTINCT ON (store_name, store_city) *
FROM $typed_sales WHERE store_name IS NOT NULL ORDER BY arrival_no
