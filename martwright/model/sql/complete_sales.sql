-- The staged sales that name a day, a customer, a seller, a store and a product.
SELECT * FROM $typed_sales
WHERE COLUMNS(['sale_date', 'customer_email', 'seller_email', 'store_name', 'product_name'])
    IS NOT NULL
