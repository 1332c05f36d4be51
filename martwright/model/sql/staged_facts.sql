-- The facts of the staged sales, with the natural keys that their ids stand for.
SELECT
    sale.serial_no AS sale_id,
    customer.serial_no AS customer_id,
    seller.serial_no AS seller_id,
    sale.product_id,
    store.serial_no AS store_id,
    sale_day.serial_no AS date_id,
    sale.sale_quantity,
    sale.sale_total_price,
    sale.arrival_no,
    sale.customer_email,
    sale.seller_email,
    sale.product_name,
    sale.product_brand AS brand,
    sale.store_name,
    sale.store_city,
    sale.sale_date AS full_date
FROM $loaded_sales AS sale
JOIN $first_customers AS customer ON customer.customer_email = sale.customer_email
JOIN $first_sellers AS seller ON seller.seller_email = sale.seller_email
JOIN $first_dates AS sale_day ON sale_day.sale_date = sale.sale_date
JOIN $first_stores AS store
    ON store.store_name = sale.store_name AND store.store_city IS NOT DISTINCT FROM sale.store_city
