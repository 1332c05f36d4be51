-- One row per staged record and typed column: the raw text, and what it is read as, if anything.
SELECT arrival_no, file_no, column_name, cells.value, typed.reading
FROM (
    SELECT arrival_no, CAST(COLUMNS('_(age|quantity|reviews|price|weight|rating|date)$') AS VARCHAR)
    FROM $typed_sales
) UNPIVOT INCLUDE NULLS (reading FOR column_name IN (* EXCLUDE (arrival_no))) AS typed
JOIN $staged_cells AS cells USING (arrival_no, column_name)
