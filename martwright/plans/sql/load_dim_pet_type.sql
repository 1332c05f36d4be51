SELECT serial_no AS type_id, customer_pet_type AS type_name FROM $first_pet_types
