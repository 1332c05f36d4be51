SELECT
    ['both', 'customer', 'store', 'all'][grouping(buyer.country, store.country) + 1] AS level,
    buyer.country AS customer_country,
    store.country AS store_country,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM wh_fact JOIN wh_customer AS buyer USING (customer_id) JOIN wh_store AS store USING (store_id)
GROUP BY CUBE (buyer.country, store.country)
HAVING sales_count > 0
