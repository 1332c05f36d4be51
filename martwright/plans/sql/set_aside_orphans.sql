WITH actions(table_name, action) AS (
    SELECT 'wh_fact', if(
        customer_id IN (SELECT customer_id FROM wh_customer)
            AND seller_id IN (SELECT seller_id FROM wh_seller)
            AND product_id IN (SELECT product_id FROM wh_product)
            AND store_id IN (SELECT store_id FROM wh_store)
            AND date_id IN (SELECT date_id FROM wh_date),
        'kept',
        'set_aside'
    )
    FROM wh_fact
    UNION ALL
    SELECT 'wh_product', if(
        product.category_id IS NOT DISTINCT FROM category.category_id
            AND product.supplier_id IS NOT DISTINCT FROM supplier.supplier_id,
        'kept',
        'cleared'
    )
    FROM wh_product AS product
    LEFT JOIN wh_category AS category ON category.category_id = product.category_id
    LEFT JOIN wh_supplier AS supplier ON supplier.supplier_id = product.supplier_id
    UNION ALL
    SELECT 'wh_pet', CASE
        WHEN email IS NULL THEN 'set_aside'
        WHEN type_id IS DISTINCT FROM kind.trait_id THEN 'cleared'
        WHEN breed_id IS DISTINCT FROM breed.trait_id THEN 'cleared'
        ELSE 'kept'
    END
    FROM wh_pet
    LEFT JOIN wh_customer USING (customer_id)
    LEFT JOIN wh_pet_trait AS kind ON kind.trait_id = type_id AND kind.trait_kind = 'type'
    LEFT JOIN wh_pet_trait AS breed ON breed.trait_id = breed_id AND breed.trait_kind = 'breed'
)
SELECT table_name, action, count(*) AS row_count FROM actions GROUP BY ALL
