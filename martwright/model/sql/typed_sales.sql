-- The staged sales in their target types, with null for every blank or unreadable value.
SELECT
    arrival_no,
    file_no,
    landed_at,
    arrival_no - min(arrival_no) OVER () + 1 AS serial_no,
    nullif(COLUMNS(* EXCLUDE (
        arrival_no, file_no, landed_at, customer_age, product_quantity, product_reviews,
        sale_quantity, product_price, product_weight, sale_total_price, product_rating,
        sale_date, product_release_date, product_expiry_date
    )), ''),
    TRY_CAST(regexp_extract(
        COLUMNS(['customer_age', 'product_quantity', 'product_reviews', 'sale_quantity']),
        '^ *([+-]?[0-9]+) *$', 1
    ) AS INTEGER),
    TRY_CAST(regexp_extract(
        COLUMNS(['product_price', 'product_weight', 'sale_total_price']),
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) AS DECIMAL(10, 2)),
    TRY_CAST(regexp_extract(
        product_rating, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) AS DECIMAL(3, 1)) AS product_rating,
    CAST(try_strptime(regexp_extract(
        replace(COLUMNS(['sale_date', 'product_release_date', 'product_expiry_date']), '0000', '?'),
        '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
    ), '%m/%d/%Y') AS DATE)
FROM staged_sales
