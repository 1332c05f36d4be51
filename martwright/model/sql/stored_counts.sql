-- The size of each stored table, under the model's name for it.
SELECT unnest(map_keys(sizes)) AS tbl, unnest(map_values(sizes)) AS count
FROM (SELECT MAP {
    'dim_date': (SELECT count(*) FROM wh_date),
    'dim_pet_type': (SELECT count(*) FROM wh_pet_trait WHERE trait_kind = 'type'),
    'dim_pet_breed': (SELECT count(*) FROM wh_pet_trait WHERE trait_kind = 'breed'),
    'dim_customer': (SELECT count(*) FROM wh_customer),
    'dim_pet': (SELECT count(*) FROM wh_pet),
    'dim_seller': (SELECT count(*) FROM wh_seller),
    'dim_store': (SELECT count(*) FROM wh_store),
    'dim_product_category': (SELECT count(*) FROM wh_category),
    'dim_supplier': (SELECT count(*) FROM wh_supplier),
    'dim_product': (SELECT count(*) FROM wh_product),
    'fact_sales': (SELECT count(*) FROM wh_fact)
} AS sizes)
