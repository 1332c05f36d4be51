-- The first record of each seller.
SELECT DISTINCT ON (seller_email) *
FROM $typed_sales WHERE seller_email IS NOT NULL ORDER BY arrival_no
