SELECT
    first_name || ' ' || last_name AS customer,
    kind.trait_name AS pet_type,
    breed.trait_name AS pet_breed,
    pet_name
FROM wh_pet
JOIN wh_customer USING (customer_id)
JOIN wh_pet_trait AS kind ON kind.trait_id = type_id AND kind.trait_kind = 'type'
JOIN wh_pet_trait AS breed ON breed.trait_id = breed_id AND breed.trait_kind = 'breed'
ORDER BY customer NULLS LAST
