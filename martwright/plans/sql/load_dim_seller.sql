SELECT
    typed.serial_no AS seller_id,
    raw.seller_first_name AS first_name,
    raw.seller_last_name AS last_name,
    typed.seller_email AS email,
    typed.seller_country AS country,
    typed.seller_postal_code AS postal_code
FROM $first_sellers AS typed JOIN staged_sales AS raw USING (arrival_no)
