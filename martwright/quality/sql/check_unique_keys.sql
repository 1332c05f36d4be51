WITH members(table_name, id, key_1, key_2) AS (
    SELECT 'wh_date', date_id, CAST(full_date AS VARCHAR), NULL FROM wh_date
    UNION ALL SELECT 'wh_customer', customer_id, email, NULL FROM wh_customer
    UNION ALL SELECT 'wh_seller', seller_id, email, NULL FROM wh_seller
    UNION ALL SELECT 'wh_pet', pet_id, CAST(customer_id AS VARCHAR), pet_name FROM wh_pet
    UNION ALL SELECT 'wh_pet_trait', trait_id, trait_kind, trait_name FROM wh_pet_trait
    UNION ALL SELECT 'wh_store', store_id, store_name, city FROM wh_store
    UNION ALL SELECT 'wh_category', category_id, category_name, pet_category FROM wh_category
    UNION ALL SELECT 'wh_supplier', supplier_id, supplier_name, city FROM wh_supplier
    UNION ALL SELECT 'wh_product', product_id, product_name, brand FROM wh_product
),
ids AS (SELECT table_name, id FROM members UNION ALL SELECT 'wh_fact', sale_id FROM wh_fact),
keys AS (
    SELECT *, 'natural' AS key_kind FROM members
    UNION ALL SELECT *, CAST(id AS VARCHAR), NULL, 'primary' FROM ids
)
SELECT table_name, key_kind, key_1, key_2, count(*) AS copies, min(id) AS lowest_id
FROM keys
GROUP BY ALL
HAVING copies > 1
