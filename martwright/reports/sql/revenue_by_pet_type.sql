WITH owned AS (
    SELECT customer_id, trait_name AS pet_type, count(*) OVER (PARTITION BY customer_id) AS types
    FROM wh_pet JOIN wh_pet_trait ON trait_id = type_id AND trait_kind = 'type'
    GROUP BY customer_id, trait_name
)
SELECT
    pet_type,
    category_name,
    count(*) AS sales_count,
    CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue,
    coalesce(sum(CAST(sale_total_price AS DOUBLE) / coalesce(types, 1)), 0) AS allocated_revenue
FROM $filed_sales JOIN wh_customer USING (customer_id) LEFT JOIN owned USING (customer_id)
GROUP BY ALL
