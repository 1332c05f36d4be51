SELECT table_name, column_name, id AS missing_id, count(*) AS orphan_rows
FROM $dangling_references
GROUP BY ALL
