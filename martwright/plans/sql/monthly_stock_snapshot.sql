WITH readings AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS read_in
    FROM $typed_sales
    WHERE COLUMNS(['product_name', 'sale_date', 'product_quantity']) IS NOT NULL
),
months AS (
    SELECT
        product_name AS name,
        product_brand AS brand,
        CAST(unnest(generate_series(min(read_in), max(read_in), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM readings
    GROUP BY product_name, product_brand
),
closings AS (
    SELECT
        product_name,
        brand,
        month,
        first(product_quantity ORDER BY sale_date DESC, arrival_no DESC) AS closing_stock,
        max(sale_date) AS counted_on,
        count(*) FILTER (WHERE read_in = month) AS readings
    FROM months
    JOIN readings
        ON product_name = name AND product_brand IS NOT DISTINCT FROM brand AND read_in <= month
    GROUP BY product_name, brand, month
)
SELECT
    *,
    CAST(closing_stock AS BIGINT)
        - lag(closing_stock) OVER (PARTITION BY product_name, brand ORDER BY month) AS stock_change
FROM closings
