SELECT *, false AS is_new FROM wh_customer
UNION ALL
SELECT
    customer_id + greatest((SELECT max(customer_id) FROM wh_customer), 0),
    * EXCLUDE (customer_id),
    true
FROM $staged_customers ANTI JOIN wh_customer USING (email)
