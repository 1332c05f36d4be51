-- One row per staged value that is unreadable or too long.
SELECT arrival_no, file_no, column_name, place, 'unreadable' AS fault
FROM $typed_cells JOIN $staged_columns USING (column_name)
WHERE value <> '' AND reading IS NULL
UNION ALL
SELECT arrival_no, file_no, column_name, place, 'too_long'
FROM $staged_cells JOIN $staged_columns USING (column_name)
WHERE length(rtrim(value, ' ')) > max_allowed
