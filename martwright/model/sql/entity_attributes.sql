-- The staged columns that describe each entity without being part of its natural key.
SELECT
    CASE
        WHEN column_name LIKE 'customer_pet_%' THEN 'pet'
        WHEN column_name = 'pet_category' THEN 'product'
        ELSE split_part(column_name, '_', 1)
    END AS entity,
    column_name AS attribute
FROM $staged_columns
WHERE column_name NOT LIKE 'sale_%' AND column_name NOT IN (
    'id', 'customer_email', 'customer_pet_name', 'seller_email', 'store_name', 'store_city',
    'supplier_name', 'supplier_city', 'product_name', 'product_brand'
)
