WITH determinants AS (
    SELECT unnest([
        'id', 'sale_customer_id', 'sale_seller_id', 'sale_product_id', 'customer_email',
        'seller_email', 'store_name', 'supplier_name', 'product_name', 'customer_pet_breed'
    ]) AS determinant
),
filled AS MATERIALIZED (SELECT * FROM $staged_cells WHERE value <> ''),
combinations AS (
    SELECT determinant, other.column_name AS dependent, one.value AS key, count(*) AS n
    FROM determinants
    JOIN filled AS one ON one.column_name = determinant
    JOIN filled AS other USING (arrival_no)
    GROUP BY determinant, dependent, key, other.value
),
per_key AS (
    SELECT determinant, dependent, key, sum(n) AS compared, max(n) AS agreeing
    FROM combinations GROUP BY ALL
),
wanted AS (
    SELECT determinant, column_name AS dependent
    FROM determinants JOIN $staged_columns ON column_name <> determinant
)
SELECT
    determinant,
    dependent,
    CAST(coalesce(sum(compared), 0) AS BIGINT) AS rows_compared,
    CAST(coalesce(sum(agreeing), 0) AS BIGINT) AS rows_agreeing,
    rows_agreeing / nullif(rows_compared, 0) AS strength
FROM wanted LEFT JOIN per_key USING (determinant, dependent)
GROUP BY determinant, dependent
