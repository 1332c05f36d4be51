SELECT serial_no AS breed_id, customer_pet_breed AS breed_name FROM $first_pet_breeds
