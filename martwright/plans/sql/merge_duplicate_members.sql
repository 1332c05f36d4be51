WITH members(table_name, removed_id, key) AS (
    SELECT 'wh_store', store_id, [store_name, city] FROM wh_store
    UNION ALL SELECT 'wh_product', product_id, [product_name, brand] FROM wh_product
    UNION ALL SELECT 'wh_supplier', supplier_id, [supplier_name, city] FROM wh_supplier
    UNION ALL SELECT 'wh_category', category_id, [category_name, pet_category] FROM wh_category
),
pointers(parent, id) AS (
    SELECT 'wh_store', store_id FROM wh_fact
    UNION ALL SELECT 'wh_product', product_id FROM wh_fact
    UNION ALL SELECT 'wh_supplier', supplier_id FROM wh_product
    UNION ALL SELECT 'wh_category', category_id FROM wh_product
)
SELECT
    table_name,
    removed_id,
    min(removed_id) OVER (PARTITION BY table_name, key) AS kept_id,
    (SELECT count(*) FROM pointers WHERE parent = table_name AND id = removed_id)
        AS references_moved
FROM members
QUALIFY removed_id <> kept_id
