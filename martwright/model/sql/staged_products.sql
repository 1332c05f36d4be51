-- The product dimension of the staged sales, with the natural keys of each product's parents.
SELECT
    product.serial_no AS product_id,
    product.product_name,
    category.serial_no AS category_id,
    supplier.serial_no AS supplier_id,
    product.product_price AS price,
    product.product_quantity AS quantity,
    product.product_weight AS weight,
    product.product_color AS color,
    product.product_size AS size,
    product.product_brand AS brand,
    product.product_material AS material,
    product.product_description AS description,
    product.product_rating AS rating,
    product.product_reviews AS reviews,
    product.product_release_date AS release_date,
    product.product_expiry_date AS expiry_date,
    product.product_category AS category_name,
    product.pet_category,
    product.supplier_name,
    product.supplier_city
FROM $first_products AS product
JOIN $first_categories AS category
    ON category.product_category = product.product_category
    AND category.pet_category IS NOT DISTINCT FROM product.pet_category
JOIN $first_suppliers AS supplier
    ON supplier.supplier_name = product.supplier_name
    AND supplier.supplier_city IS NOT DISTINCT FROM product.supplier_city
