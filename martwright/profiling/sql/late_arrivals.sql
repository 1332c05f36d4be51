WITH months AS (
    SELECT
        CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
        count(*) AS sales_count,
        CAST(max(CAST(landed_at AS DATE) - sale_date) AS INTEGER) AS max_lag_days,
        CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS amount
    FROM $typed_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(sales_count) OVER (PARTITION BY sale_month ORDER BY landed_month)
        / sum(sales_count) OVER (PARTITION BY sale_month) AS share_landed
FROM months
