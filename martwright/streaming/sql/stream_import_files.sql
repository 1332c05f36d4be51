SELECT
    file_no,
    if(well_formed, 'loaded', 'rejected') AS status,
    if(well_formed, len(records), 0) AS rows_staged
FROM $delivered_files
