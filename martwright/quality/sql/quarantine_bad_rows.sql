SELECT
    arrival_no,
    file_no,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (WHERE fault = 'unreadable'), '')
        AS unreadable_columns,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (WHERE fault = 'too_long'), '')
        AS too_long_columns
FROM $value_faults
GROUP BY ALL
