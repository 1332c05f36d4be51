WITH counted AS (
    SELECT 'wh_fact' AS table_name, count(*) AS rows_checked, count(COLUMNS('_id$')) FROM wh_fact
    UNION ALL BY NAME
    SELECT 'wh_date' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM wh_date
    UNION ALL BY NAME
    SELECT 'wh_customer' AS table_name, count(*) AS rows_checked, count(COLUMNS('_id$|email'))
    FROM wh_customer
    UNION ALL BY NAME
    SELECT 'wh_seller' AS table_name, count(*) AS rows_checked, count(COLUMNS('_id$|email'))
    FROM wh_seller
    UNION ALL BY NAME
    SELECT 'wh_pet' AS table_name, count(*) AS rows_checked, count(COLUMNS('(pet|customer)_id'))
    FROM wh_pet
    UNION ALL BY NAME
    SELECT 'wh_pet_trait' AS table_name, count(*) AS rows_checked, count(COLUMNS('_(id|name)$'))
    FROM wh_pet_trait
    UNION ALL BY NAME
    SELECT 'wh_store' AS table_name, count(*) AS rows_checked, count(COLUMNS('store_id'))
    FROM wh_store
    UNION ALL BY NAME
    SELECT 'wh_category' AS table_name, count(*) AS rows_checked, count(COLUMNS('^category_'))
    FROM wh_category
    UNION ALL BY NAME
    SELECT 'wh_supplier' AS table_name, count(*) AS rows_checked, count(COLUMNS('^supplier_'))
    FROM wh_supplier
    UNION ALL BY NAME
    SELECT 'wh_product' AS table_name, count(*) AS rows_checked, count(COLUMNS('product_id'))
    FROM wh_product
)
SELECT table_name, column_name, rows_checked, rows_checked - filled AS violations
FROM counted UNPIVOT (filled FOR column_name IN (* EXCLUDE (table_name, rows_checked)))
