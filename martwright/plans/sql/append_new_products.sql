WITH unseen AS (
    SELECT
        *,
        (
            SELECT min(category_id) FROM wh_category AS stored
            WHERE stored.category_name = staged.category_name
                AND stored.pet_category IS NOT DISTINCT FROM staged.pet_category
        ) AS stored_category_id,
        (
            SELECT min(supplier_id) FROM wh_supplier AS stored
            WHERE stored.supplier_name = staged.supplier_name
                AND stored.city IS NOT DISTINCT FROM staged.supplier_city
        ) AS stored_supplier_id
    FROM $staged_products AS staged
    ANTI JOIN wh_product
        ON wh_product.product_name = staged.product_name
        AND wh_product.brand IS NOT DISTINCT FROM staged.brand
)
SELECT
    product_id + greatest((SELECT max(product_id) FROM wh_product), 0) AS product_id,
    product_name,
    brand,
    coalesce(stored_category_id, category_id + greatest(
        (SELECT max(category_id) FROM wh_category), (SELECT max(category_id) FROM wh_product), 0
    )) AS category_id,
    coalesce(stored_supplier_id, supplier_id + greatest(
        (SELECT max(supplier_id) FROM wh_supplier), (SELECT max(supplier_id) FROM wh_product), 0
    )) AS supplier_id,
    category_name,
    pet_category,
    supplier_name,
    supplier_city,
    stored_category_id,
    stored_supplier_id
FROM unseen
