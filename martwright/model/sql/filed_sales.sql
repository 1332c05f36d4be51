-- The stored facts that reach a category through their product.
SELECT wh_fact.*, product_name, brand, category_name, pet_category
FROM wh_fact JOIN wh_product USING (product_id) JOIN wh_category USING (category_id)
