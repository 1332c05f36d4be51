SELECT * EXCLUDE (arrival_no, file_no, landed_at)
FROM staged_sales SEMI JOIN $value_faults USING (arrival_no)
