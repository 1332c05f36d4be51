-- One row per staged record and entity that it names, with the entity's natural key.
SELECT arrival_no, entity, key FROM (
    SELECT
        arrival_no,
        [customer_email] AS customer,
        CASE WHEN customer_pet_name IS NOT NULL THEN [customer_email, customer_pet_name] END AS pet,
        [seller_email] AS seller,
        [store_name, store_city] AS store,
        [supplier_name, supplier_city] AS supplier,
        [product_name, product_brand] AS product
    FROM $typed_sales
) UNPIVOT (key FOR entity IN (* EXCLUDE (arrival_no)))
WHERE key[1] IS NOT NULL
