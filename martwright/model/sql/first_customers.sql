-- The first record of each customer.
SELECT DISTINCT ON (customer_email) *
FROM $typed_sales WHERE customer_email IS NOT NULL ORDER BY arrival_no
