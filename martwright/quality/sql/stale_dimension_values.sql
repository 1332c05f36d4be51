WITH stored AS (
    SELECT 'customer' AS entity, [email] AS key, CAST(COLUMNS(*) AS VARCHAR) FROM wh_customer
    UNION ALL BY NAME
    SELECT 'seller' AS entity, [email] AS key, CAST(COLUMNS(*) AS VARCHAR) FROM wh_seller
    UNION ALL BY NAME
    SELECT 'store' AS entity, [store_name, city] AS key, CAST(COLUMNS(*) AS VARCHAR) FROM wh_store
    UNION ALL BY NAME
    SELECT 'supplier' AS entity, [supplier_name, city] AS key, CAST(COLUMNS(*) AS VARCHAR)
    FROM wh_supplier
    UNION ALL BY NAME
    SELECT 'product' AS entity, [product_name, brand] AS key, CAST(COLUMNS(*) AS VARCHAR)
    FROM (FROM wh_product LEFT JOIN wh_category USING (category_id))
    UNION ALL BY NAME
    SELECT
        'pet' AS entity,
        [email, pet_name] AS key,
        kind.trait_name AS type_name,
        breed.trait_name AS breed_name
    FROM wh_pet
    JOIN wh_customer USING (customer_id)
    LEFT JOIN wh_pet_trait AS kind ON kind.trait_id = type_id AND kind.trait_kind = 'type'
    LEFT JOIN wh_pet_trait AS breed ON breed.trait_id = breed_id AND breed.trait_kind = 'breed'
),
stored_cells AS (
    FROM stored UNPIVOT INCLUDE NULLS (old FOR attribute IN (* EXCLUDE (entity, key)))
),
listed AS (
    SELECT
        entity,
        attribute AS column_name,
        CASE attribute
            WHEN 'supplier_contact' THEN 'contact_name'
            WHEN 'product_category' THEN 'category_name'
            WHEN 'customer_pet_type' THEN 'type_name'
            WHEN 'customer_pet_breed' THEN 'breed_name'
            ELSE replace(attribute, entity || '_', '')
        END AS attribute
    FROM $entity_attributes
),
usable AS (
    FROM (SELECT arrival_no, CAST(COLUMNS(* EXCLUDE (arrival_no)) AS VARCHAR) FROM $typed_sales)
    UNPIVOT (value FOR column_name IN (* EXCLUDE (arrival_no)))
),
latest AS (
    SELECT entity, key, attribute, arg_max(value, arrival_no) AS newest
    FROM $named_entities JOIN listed USING (entity) JOIN usable USING (arrival_no, column_name)
    GROUP BY ALL
)
SELECT
    entity,
    attribute,
    count(newest) AS members_compared,
    count(newest) FILTER (WHERE newest IS DISTINCT FROM old) AS members_outdated
FROM listed
LEFT JOIN (FROM latest JOIN stored_cells USING (entity, key, attribute)) USING (entity, attribute)
GROUP BY ALL
