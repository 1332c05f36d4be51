WITH numbers AS (SELECT column_name, TRY_CAST(reading AS DECIMAL(12, 2)) AS value FROM $typed_cells)
SELECT
    column_name,
    count(value) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    CAST(median(CAST(value AS DECIMAL(13, 3))) AS DOUBLE) AS median_value,
    stddev_samp(value) AS stddev_value
FROM $staged_columns LEFT JOIN numbers USING (column_name)
WHERE column_name SIMILAR TO '.*_(age|quantity|reviews|price|weight|rating)'
GROUP BY column_name
