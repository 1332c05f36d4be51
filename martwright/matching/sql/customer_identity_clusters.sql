WITH RECURSIVE keyed AS (
    SELECT DISTINCT
        customer_email AS email,
        unnest([
            [translate(
                trim(customer_email, ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            )],
            CASE WHEN customer_first_name || customer_last_name || customer_postal_code IS NOT NULL
                THEN [customer_first_name, customer_last_name, customer_postal_code] END
        ]) AS key
    FROM $typed_sales
    WHERE contains(customer_email, '@')
),
links AS (
    SELECT DISTINCT a.email AS one, b.email AS two FROM keyed AS a JOIN keyed AS b USING (key)
),
reached(email, other) AS (
    SELECT one, two FROM links
    UNION SELECT email, two FROM reached JOIN links ON one = other
)
SELECT email, min(other) AS cluster_email, count(*) AS cluster_size FROM reached GROUP BY email
