-- A member's id is the serial number of the record it was taken from.
WITH said AS MATERIALIZED (
    FROM (SELECT serial_no, CAST(COLUMNS(* EXCLUDE (serial_no)) AS VARCHAR) FROM $typed_sales)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (* EXCLUDE (serial_no)))
),
members AS (
    SELECT sale_id, replace(link, '_id', '') AS entity, member_id FROM $staged_facts
    UNPIVOT (member_id FOR link IN (customer_id, seller_id, store_id, product_id))
),
compared AS (
    SELECT entity, own.attribute, own.value IS DISTINCT FROM kept.value AS differs
    FROM members
    JOIN $entity_attributes AS listed USING (entity)
    JOIN said AS own ON own.serial_no = sale_id AND own.attribute = listed.attribute
    JOIN said AS kept ON kept.serial_no = member_id AND kept.attribute = listed.attribute
)
SELECT
    entity,
    attribute,
    count(differs) AS sales_compared,
    count(*) FILTER (WHERE differs) AS sales_differing
FROM $entity_attributes LEFT JOIN compared USING (entity, attribute)
WHERE entity IN ('customer', 'seller', 'store', 'product')
GROUP BY ALL
