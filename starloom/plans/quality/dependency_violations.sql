-- uses: surviving_orders
SELECT batch_id, rule, key_1, key_2, count(DISTINCT value) AS value_count
FROM (
    SELECT batch_id, 'city_state_postal' AS rule, city AS key_1, state AS key_2, postal_code AS value
    FROM surviving_orders
    UNION ALL SELECT batch_id, 'customer_city', customer_id, NULL, city FROM surviving_orders
    UNION ALL SELECT batch_id, 'city_state', city, NULL, state FROM surviving_orders
    UNION ALL SELECT batch_id, 'product_name', product_id, NULL, product_name FROM surviving_orders
)
GROUP BY ALL
HAVING value_count > 1
