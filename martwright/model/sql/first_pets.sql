-- The first record of each pet that gives its type and its breed.
SELECT DISTINCT ON (customer_email, customer_pet_name) *
FROM $typed_sales
WHERE COLUMNS('^customer_(email|pet_name|pet_type|pet_breed)$') IS NOT NULL
ORDER BY arrival_no
