-- One row per staged record and text column, nulls included.
SELECT arrival_no, file_no, column_name, value
FROM staged_sales
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (arrival_no, file_no, landed_at)))
