WITH RECURSIVE links AS (
    SELECT a.supplier_id AS one, b.supplier_id AS two
    FROM wh_supplier AS a
    JOIN wh_supplier AS b ON a.email = nullif(b.email, '') OR a.phone = nullif(b.phone, '')
),
reached(supplier_id, other) AS (
    SELECT supplier_id, supplier_id FROM wh_supplier
    UNION SELECT supplier_id, two FROM reached JOIN links ON one = other
)
SELECT
    reached.supplier_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_size,
    count(product_id) AS group_products
FROM reached LEFT JOIN wh_product ON wh_product.supplier_id = other
GROUP BY ALL
