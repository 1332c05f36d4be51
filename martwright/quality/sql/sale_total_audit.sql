SELECT
    arrival_no,
    CAST(CAST(product_price AS DECIMAL(20, 2)) * sale_quantity AS DECIMAL(20, 2)) AS expected_total,
    sale_total_price AS stated_total,
    CAST(stated_total - expected_total AS DECIMAL(20, 2)) AS difference
FROM $typed_sales
WHERE difference <> 0
