-- Each delivered file with its data records as lists of raw fields, and whether it is well-formed.
SELECT
    file_no,
    file_name,
    records,
    csv_text IS NOT NULL
        AND len(regexp_extract_all(csv_text, '"')) % 2 = 0
        AND len([fields FOR fields IN records IF len(fields) <> 50]) = 0 AS well_formed
FROM (
    SELECT *, [
        regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1)
        FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:[^"\n]|"[^"]*")+')
        IF line <> chr(13)
    ][2:] AS records
    FROM sale_files
)
