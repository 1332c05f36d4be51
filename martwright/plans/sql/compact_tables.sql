SELECT 'staging_mock_data' AS tbl, count(*) AS count FROM staged_sales
UNION ALL SELECT * FROM $stored_counts
