WITH days AS (
    SELECT DISTINCT ON (customer_email, sale_date)
        customer_email AS email,
        sale_date,
        customer_country AS country,
        customer_postal_code AS postal_code
    FROM $typed_sales
    WHERE COLUMNS('^(sale_date|customer_(email|country|postal_code))$') IS NOT NULL
    ORDER BY arrival_no DESC
),
moves AS (
    SELECT * FROM days
    QUALIFY [country, postal_code] IS DISTINCT FROM
        lag([country, postal_code]) OVER (PARTITION BY email ORDER BY sale_date)
)
SELECT
    email,
    CAST(row_number() OVER in_time AS INTEGER) AS version,
    country,
    postal_code,
    sale_date AS valid_from,
    lead(sale_date) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY email ORDER BY sale_date)
