WITH months AS (
    SELECT
        store_id,
        CAST(date_trunc('month', full_date) AS DATE) AS month_start,
        store_name,
        CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM wh_fact JOIN wh_date USING (date_id) JOIN wh_store USING (store_id)
    GROUP BY ALL
)
SELECT
    this.*,
    prior.revenue AS previous_revenue,
    CASE WHEN prior.revenue > 0
        THEN CAST(this.revenue - prior.revenue AS DOUBLE) / CAST(prior.revenue AS DOUBLE)
    END AS growth,
    CAST(sum(this.revenue) OVER so_far AS DECIMAL(20, 2)) AS year_to_date
FROM months AS this
LEFT JOIN months AS prior
    ON prior.store_id = this.store_id AND prior.month_start + INTERVAL 1 MONTH = this.month_start
WINDOW so_far AS (PARTITION BY this.store_id, year(this.month_start) ORDER BY this.month_start)
