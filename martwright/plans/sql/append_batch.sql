WITH staged(tbl, key) AS (
    SELECT 'dim_date', [CAST(sale_date AS VARCHAR)] FROM $first_dates
    UNION ALL SELECT 'dim_pet_type', [customer_pet_type] FROM $first_pet_types
    UNION ALL SELECT 'dim_pet_breed', [customer_pet_breed] FROM $first_pet_breeds
    UNION ALL SELECT 'dim_customer', [customer_email] FROM $first_customers
    UNION ALL SELECT 'dim_pet', [customer_email, customer_pet_name] FROM $first_pets
    UNION ALL SELECT 'dim_seller', [seller_email] FROM $first_sellers
    UNION ALL SELECT 'dim_store', [store_name, store_city] FROM $first_stores
    UNION ALL SELECT 'dim_product_category', [product_category, pet_category] FROM $first_categories
    UNION ALL SELECT 'dim_supplier', [supplier_name, supplier_city] FROM $first_suppliers
    UNION ALL SELECT 'dim_product', [product_name, product_brand] FROM $first_products
    UNION ALL SELECT 'fact_sales', [CAST(arrival_no AS VARCHAR)] FROM $appended_sales
),
stored(tbl, key) AS (
    SELECT 'dim_date', [CAST(full_date AS VARCHAR)] FROM wh_date
    UNION ALL SELECT 'dim_pet_' || trait_kind, [trait_name] FROM wh_pet_trait
    UNION ALL SELECT 'dim_customer', [email] FROM wh_customer
    UNION ALL SELECT 'dim_pet', [email, pet_name] FROM wh_pet JOIN wh_customer USING (customer_id)
    UNION ALL SELECT 'dim_seller', [email] FROM wh_seller
    UNION ALL SELECT 'dim_store', [store_name, city] FROM wh_store
    UNION ALL SELECT 'dim_product_category', [category_name, pet_category] FROM wh_category
    UNION ALL SELECT 'dim_supplier', [supplier_name, city] FROM wh_supplier
    UNION ALL SELECT 'dim_product', [product_name, brand] FROM wh_product
),
added AS (SELECT tbl, count(*) AS count FROM (FROM staged EXCEPT FROM stored) GROUP BY tbl)
SELECT
    tbl,
    sizes.count AS rows_before,
    coalesce(added.count, 0) AS rows_added,
    rows_before + rows_added AS rows_after
FROM $stored_counts AS sizes LEFT JOIN added USING (tbl)
