WITH sales AS (
    SELECT
        *,
        CAST(date_trunc('month', min(full_date) OVER (PARTITION BY customer_id)) AS DATE)
            AS cohort_month
    FROM wh_fact JOIN wh_date USING (date_id) JOIN wh_customer USING (customer_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, full_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(20, 2)) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
