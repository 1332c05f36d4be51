SELECT
    pet.serial_no AS pet_id,
    owner.serial_no AS customer_id,
    pet.customer_pet_name AS pet_name,
    kind.serial_no AS type_id,
    breed.serial_no AS breed_id,
    pet.customer_email,
    pet.customer_pet_type AS type_name,
    pet.customer_pet_breed AS breed_name
FROM $first_pets AS pet
JOIN $first_customers AS owner ON owner.customer_email = pet.customer_email
JOIN $first_pet_types AS kind ON kind.customer_pet_type = pet.customer_pet_type
JOIN $first_pet_breeds AS breed ON breed.customer_pet_breed = pet.customer_pet_breed
