SELECT
    column_name,
    count(arrival_no) FILTER (WHERE coalesce(value, '') = '') AS blanks,
    count(reading) AS readable,
    count(arrival_no) - blanks - readable AS violations,
    min(arrival_no) FILTER (WHERE value <> '' AND reading IS NULL) AS first_bad_arrival_no,
    arg_min(value, arrival_no) FILTER (WHERE value <> '' AND reading IS NULL) AS first_bad_value
FROM $staged_columns LEFT JOIN $typed_cells USING (column_name)
WHERE column_name SIMILAR TO '.*_(age|quantity|reviews|price|weight|rating|date)'
GROUP BY column_name
