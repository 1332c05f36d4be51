SELECT
    column_name,
    count(arrival_no) - count(value) AS nulls,
    count(*) FILTER (WHERE value = '') AS empties,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM $staged_columns LEFT JOIN $staged_cells USING (column_name)
GROUP BY column_name
