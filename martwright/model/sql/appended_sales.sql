-- The sales that load into the stored warehouse: their product is stored, or staged in full.
SELECT * FROM $complete_sales AS sale
SEMI JOIN (
    SELECT product_name, brand FROM wh_product
    UNION ALL SELECT product_name, product_brand FROM $first_products
) AS known
    ON known.product_name = sale.product_name
    AND known.brand IS NOT DISTINCT FROM sale.product_brand
