WITH copied AS (
    SELECT
        * EXCLUDE (arrival_no, file_no, landed_at),
        min(arrival_no) AS first_arrival_no,
        max(arrival_no) AS last_arrival_no,
        count(*) AS copies,
        count(DISTINCT file_no) AS file_count
    FROM staged_sales
    GROUP BY ALL
)
SELECT
    first_arrival_no,
    last_arrival_no,
    copies,
    file_count,
    CAST((copies - 1) * typed.sale_total_price AS DECIMAL(20, 2)) AS surplus_amount
FROM copied JOIN $typed_sales AS typed ON typed.arrival_no = first_arrival_no
WHERE copies > 1
