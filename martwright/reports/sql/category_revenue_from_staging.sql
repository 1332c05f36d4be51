SELECT
    filed_category AS category_name,
    filed_pet_category AS pet_category,
    count(*) AS sales_count,
    CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM $loaded_sales
GROUP BY filed_category, filed_pet_category
