SELECT
    sale_id,
    product_id,
    store_id,
    full_date,
    if(full_date < release_date, 'before_release', 'after_expiry') AS problem,
    CAST(if(full_date < release_date, release_date - full_date, full_date - expiry_date) AS INTEGER)
        AS days_outside,
    sale_total_price
FROM wh_fact JOIN wh_date USING (date_id) JOIN wh_product USING (product_id)
WHERE full_date < release_date OR full_date > expiry_date
