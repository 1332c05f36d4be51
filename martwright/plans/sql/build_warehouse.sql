WITH imported AS MATERIALIZED (FROM $imported_sales),
quarantined AS (WITH staged_sales AS (SELECT * FROM imported) SELECT * FROM $value_faults),
clean AS MATERIALIZED (SELECT * FROM imported ANTI JOIN quarantined USING (arrival_no))
SELECT 'staging_mock_data' AS tbl, count(*) AS count FROM imported
UNION ALL (WITH staged_sales AS (SELECT * FROM clean) SELECT * FROM $loaded_counts)
ORDER BY tbl
