-- The first record of each pet type.
SELECT DISTINCT ON (customer_pet_type) *
FROM $typed_sales WHERE customer_pet_type IS NOT NULL ORDER BY arrival_no
