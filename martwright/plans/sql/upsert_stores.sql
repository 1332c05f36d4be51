WITH latest AS (
    SELECT
        store_name,
        store_city AS city,
        min(serial_no) AS serial_no,
        arg_max(COLUMNS('^store_(location|state|country|phone|email)$'), arrival_no) AS '\1'
    FROM $typed_sales
    WHERE store_name IS NOT NULL
    GROUP BY store_name, store_city
)
SELECT
    coalesce(old.store_id, serial_no + greatest((SELECT max(store_id) FROM wh_store), 0))
        AS store_id,
    old.store_id AS stored_id,
    coalesce(old.store_name, latest.store_name) AS store_name,
    coalesce(latest.location, old.location) AS location,
    coalesce(old.city, latest.city) AS city,
    coalesce(latest.state, old.state) AS state,
    coalesce(latest.country, old.country) AS country,
    coalesce(latest.phone, old.phone) AS phone,
    coalesce(latest.email, old.email) AS email,
    CASE
        WHEN old.store_id IS NULL THEN 'inserted'
        WHEN coalesce(latest.location, old.location) IS DISTINCT FROM old.location
            OR coalesce(latest.state, old.state) IS DISTINCT FROM old.state
            OR coalesce(latest.country, old.country) IS DISTINCT FROM old.country
            OR coalesce(latest.phone, old.phone) IS DISTINCT FROM old.phone
            OR coalesce(latest.email, old.email) IS DISTINCT FROM old.email THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM wh_store AS old
FULL JOIN latest ON latest.store_name = old.store_name AND latest.city IS NOT DISTINCT FROM old.city
