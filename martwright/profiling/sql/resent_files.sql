WITH records AS (
    SELECT arrival_no, file_no, list(value ORDER BY column_name) AS record
    FROM $staged_cells
    GROUP BY ALL
),
files AS (
    SELECT
        file_no,
        list(record ORDER BY record) AS content,
        count(*) AS row_count,
        CAST(sum(sale_total_price) AS DECIMAL(20, 2)) AS amount
    FROM records JOIN $typed_sales USING (arrival_no, file_no)
    GROUP BY file_no
)
SELECT file_no, min(file_no) OVER (PARTITION BY content) AS original_file_no, row_count, amount
FROM files
QUALIFY file_no > original_file_no
