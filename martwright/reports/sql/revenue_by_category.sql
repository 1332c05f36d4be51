WITH totals AS (
    SELECT category_name, pet_category, CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS revenue
    FROM $filed_sales
    GROUP BY ALL
)
SELECT CAST(row_number() OVER best_first AS INTEGER) AS position, *
FROM totals
WINDOW best_first AS (ORDER BY revenue DESC NULLS FIRST, category_name, pet_category)
