WITH sales AS (SELECT customer_id, full_date FROM wh_fact JOIN wh_date USING (date_id)),
recent AS (FROM sales WHERE full_date > (SELECT max(full_date) FROM sales) - 730),
judged AS (
    SELECT
        *,
        NOT EXISTS (FROM recent WHERE recent.customer_id = customer.customer_id)
            AND NOT EXISTS (FROM staged_sales WHERE customer_email = email AND email <> '') AS erased,
        (SELECT count(*) FROM wh_pet WHERE wh_pet.customer_id = customer.customer_id) AS pets
    FROM wh_customer AS customer
)
SELECT
    customer_id,
    if(erased, NULL, first_name) AS first_name,
    if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, age) AS age,
    if(erased, 'erased-' || customer_id, email) AS email,
    country,
    if(erased, NULL, postal_code) AS postal_code,
    erased,
    if(erased, pets, 0) AS pets_removed
FROM judged
