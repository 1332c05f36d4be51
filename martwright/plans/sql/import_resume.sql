WITH judged AS (
    SELECT *, min(file_no) FILTER (WHERE well_formed) OVER (PARTITION BY file_name) AS first_sound
    FROM $delivered_files
)
SELECT
    file_no,
    file_name,
    if(well_formed, if(file_no = first_sound, 'loaded', 'skipped'), 'rejected') AS status,
    if(status = 'loaded', len(records), 0) AS rows_staged
FROM judged
