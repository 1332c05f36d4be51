SELECT
    serial_no AS supplier_id,
    supplier_name,
    supplier_contact AS contact_name,
    COLUMNS('^supplier_(email|phone|address|city|country)$') AS '\1'
FROM $first_suppliers
