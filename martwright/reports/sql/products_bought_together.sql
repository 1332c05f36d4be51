WITH contents AS (
    SELECT DISTINCT [customer_id, store_id, date_id] AS basket, product_id
    FROM wh_fact
    WHERE COLUMNS(['customer_id', 'store_id', 'date_id', 'product_id']) IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM contents)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) / a.holding * (SELECT count(DISTINCT basket) FROM contents) / b.holding AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING baskets >= 2
