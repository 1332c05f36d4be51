SELECT
    serial_no AS date_id,
    sale_date AS full_date,
    CAST(year(sale_date) AS INTEGER) AS year,
    CAST(month(sale_date) AS INTEGER) AS month,
    CAST(day(sale_date) AS INTEGER) AS day,
    CAST(quarter(sale_date) AS INTEGER) AS quarter
FROM $first_dates
