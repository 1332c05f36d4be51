-- The size of every table after loading the staged sales into an empty warehouse.
SELECT 'dim_date' AS tbl, count(*) AS count FROM $first_dates
UNION ALL SELECT 'dim_pet_type', count(*) FROM $first_pet_types
UNION ALL SELECT 'dim_pet_breed', count(*) FROM $first_pet_breeds
UNION ALL SELECT 'dim_customer', count(*) FROM $first_customers
UNION ALL SELECT 'dim_pet', count(*) FROM $first_pets
UNION ALL SELECT 'dim_seller', count(*) FROM $first_sellers
UNION ALL SELECT 'dim_store', count(*) FROM $first_stores
UNION ALL SELECT 'dim_product_category', count(*) FROM $first_categories
UNION ALL SELECT 'dim_supplier', count(*) FROM $first_suppliers
UNION ALL SELECT 'dim_product', count(*) FROM $first_products
UNION ALL SELECT 'fact_sales', count(*) FROM $loaded_sales
