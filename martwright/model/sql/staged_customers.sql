-- The customer dimension of the staged sales. Names are copied as they are, empty ones too.
SELECT
    typed.serial_no AS customer_id,
    raw.customer_first_name AS first_name,
    raw.customer_last_name AS last_name,
    typed.customer_age AS age,
    typed.customer_email AS email,
    typed.customer_country AS country,
    typed.customer_postal_code AS postal_code
FROM $first_customers AS typed JOIN staged_sales AS raw USING (arrival_no)
