SELECT serial_no AS category_id, product_category AS category_name, pet_category
FROM $first_categories
