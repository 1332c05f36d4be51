WITH rated AS (
    SELECT product_id, category_name, rating, coalesce(sum(sale_quantity), 0) AS sold
    FROM wh_product JOIN wh_category USING (category_id) LEFT JOIN wh_fact USING (product_id)
    WHERE rating IS NOT NULL
    GROUP BY ALL
)
SELECT
    category_name,
    count(*) AS products,
    CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating,
    CAST(sum(sold) AS BIGINT) AS units,
    CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT sold) > 1 THEN corr(rating, sold) END
        AS correlation
FROM rated
GROUP BY category_name
