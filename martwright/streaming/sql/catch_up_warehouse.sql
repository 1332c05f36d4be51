WITH imported AS MATERIALIZED (FROM $imported_sales),
faulty AS (WITH staged_sales AS (FROM imported) SELECT arrival_no FROM $value_faults),
clean AS MATERIALIZED (FROM imported ANTI JOIN faulty USING (arrival_no)),
known AS (
    SELECT product_name AS name, brand FROM wh_product
    UNION ALL SELECT product_name, product_brand FROM $first_products
    UNION ALL (WITH staged_sales AS (FROM clean) SELECT product_name, product_brand FROM $first_products)
),
loaded AS (
    SELECT arrival_no FROM (WITH staged_sales AS (FROM clean) FROM $complete_sales)
    SEMI JOIN known ON name = product_name AND brand IS NOT DISTINCT FROM product_brand
),
sales(source, file_no, outcome, amount) AS (
    SELECT 'stored', NULL, 'loaded', sale_total_price FROM wh_fact
    UNION ALL
    SELECT
        'staged',
        file_no,
        if(arrival_no IN (SELECT arrival_no FROM $appended_sales), 'loaded', 'dropped'),
        sale_total_price
    FROM $typed_sales
    UNION ALL
    SELECT
        'delivered',
        file_no,
        CASE
            WHEN arrival_no IN (FROM faulty) THEN 'quarantined'
            WHEN arrival_no IN (FROM loaded) THEN 'loaded'
            ELSE 'dropped'
        END,
        sale_total_price
    FROM (WITH staged_sales AS (FROM imported) FROM $typed_sales)
)
SELECT source, file_no, outcome, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount
FROM sales
GROUP BY ALL
