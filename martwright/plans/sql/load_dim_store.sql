SELECT
    serial_no AS store_id,
    store_name,
    COLUMNS('^store_(location|city|state|country|phone|email)$') AS '\1'
FROM $first_stores
