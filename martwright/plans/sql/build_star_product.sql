SELECT
    wh_product.* EXCLUDE (category_id, supplier_id),
    category_name,
    pet_category,
    supplier_name,
    contact_name AS supplier_contact,
    email AS supplier_email,
    phone AS supplier_phone,
    address AS supplier_address,
    city AS supplier_city,
    country AS supplier_country
FROM wh_product LEFT JOIN wh_category USING (category_id) LEFT JOIN wh_supplier USING (supplier_id)
