-- The delivered records as staged sales, numbered in order of arrival.
SELECT
    row_number() OVER (ORDER BY file_no, record_no) AS arrival_no,
    CAST(NULL AS TIMESTAMP) AS landed_at,
    * EXCLUDE (record_no)
FROM $delivered_records
