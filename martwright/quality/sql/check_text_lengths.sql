SELECT
    column_name,
    max_allowed,
    count(*) FILTER (WHERE length(rtrim(value, ' ')) > max_allowed) AS violations,
    CAST(max(length(rtrim(value, ' '))) AS INTEGER) AS longest
FROM $staged_columns LEFT JOIN $staged_cells USING (column_name)
WHERE max_allowed IS NOT NULL
GROUP BY ALL
