WITH days AS (
    SELECT
        product_name, product_brand AS brand, sale_date, arg_max(product_price, arrival_no) AS price
    FROM $typed_sales
    WHERE product_name IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM days
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY product_name, brand ORDER BY sale_date)
)
SELECT
    product_name,
    brand,
    CAST(row_number() OVER in_time AS INTEGER) AS version,
    price,
    sale_date AS valid_from,
    lead(sale_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_name, brand ORDER BY sale_date)
