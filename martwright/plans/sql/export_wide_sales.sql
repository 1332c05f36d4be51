SELECT
    sale_id,
    full_date,
    year,
    wh_customer.email AS customer_email,
    wh_customer.country AS customer_country,
    wh_seller.email AS seller_email,
    store_name,
    wh_store.city AS store_city,
    wh_store.country AS store_country,
    product_name,
    brand,
    category_name,
    pet_category,
    supplier_name,
    sale_quantity,
    sale_total_price
FROM wh_fact
LEFT JOIN wh_date USING (date_id)
LEFT JOIN wh_customer USING (customer_id)
LEFT JOIN wh_seller USING (seller_id)
LEFT JOIN wh_store USING (store_id)
LEFT JOIN wh_product USING (product_id)
LEFT JOIN wh_category USING (category_id)
LEFT JOIN wh_supplier USING (supplier_id)
