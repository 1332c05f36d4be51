-- One row per stored reference that is not null and matches no parent row.
SELECT table_name, column_name, id FROM (
    SELECT 'wh_fact' AS table_name, column_name, id FROM wh_fact
    UNPIVOT (id FOR column_name IN (customer_id, seller_id, product_id, store_id, date_id))
    UNION ALL SELECT 'wh_product', column_name, id FROM wh_product
    UNPIVOT (id FOR column_name IN (category_id, supplier_id))
    UNION ALL SELECT 'wh_pet', column_name, id FROM wh_pet
    UNPIVOT (id FOR column_name IN (customer_id, type_id, breed_id))
) ANTI JOIN (
    SELECT 'customer_id' AS column_name, customer_id AS id FROM wh_customer
    UNION ALL SELECT 'seller_id', seller_id FROM wh_seller
    UNION ALL SELECT 'product_id', product_id FROM wh_product
    UNION ALL SELECT 'store_id', store_id FROM wh_store
    UNION ALL SELECT 'date_id', date_id FROM wh_date
    UNION ALL SELECT 'category_id', category_id FROM wh_category
    UNION ALL SELECT 'supplier_id', supplier_id FROM wh_supplier
    UNION ALL SELECT trait_kind || '_id', trait_id FROM wh_pet_trait
) USING (column_name, id)
