WITH months AS (
    SELECT
        column_name,
        CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
        count(*) AS row_count,
        count(*) - count(nullif(value, '')) AS blanks
    FROM $staged_cells JOIN staged_sales USING (arrival_no)
    GROUP BY ALL
)
SELECT
    *,
    blanks / row_count AS blank_share,
    blank_share - sum(blanks) OVER whole_column / sum(row_count) OVER whole_column AS shift
FROM months
WINDOW whole_column AS (PARTITION BY column_name)
