-- The sales that load into an empty warehouse, with their product's id and category.
SELECT
    sale.*,
    product.serial_no AS product_id,
    product.product_category AS filed_category,
    product.pet_category AS filed_pet_category
FROM $complete_sales AS sale
JOIN $first_products AS product
    ON product.product_name = sale.product_name
    AND product.product_brand IS NOT DISTINCT FROM sale.product_brand
