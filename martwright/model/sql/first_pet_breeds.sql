-- The first record of each pet breed.
SELECT DISTINCT ON (customer_pet_breed) *
FROM $typed_sales WHERE customer_pet_breed IS NOT NULL ORDER BY arrival_no
