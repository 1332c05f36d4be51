SELECT
    column_name,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER)
        AS position,
    value,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM staged_sales) AS share
FROM $staged_cells
WHERE value <> ''
GROUP BY column_name, value
QUALIFY position <= 10
