WITH judged AS (
    SELECT *, min(file_no) FILTER (WHERE NOT well_formed) OVER () AS stop FROM $delivered_files
)
SELECT
    file_no,
    file_name,
    CASE WHEN file_no = stop THEN 'failed' WHEN file_no > stop THEN 'not_reached' ELSE 'loaded' END
        AS status,
    if(status = 'loaded', len(records), 0) AS rows_loaded
FROM judged
