-- uses: accepted_members
WITH wanted AS (
    SELECT batch_id, 'city' AS foreign_key, city AS key_value, postal_code
    FROM silver_orders
    WHERE city IS NOT NULL AND postal_code IS NOT NULL
    UNION ALL SELECT batch_id, 'customer', customer_id, NULL FROM silver_orders
    UNION ALL SELECT batch_id, 'product', product_id, NULL FROM silver_orders
),
days AS (
    SELECT batch_id, 'order_date' AS foreign_key, order_date AS day FROM silver_orders
    UNION ALL SELECT batch_id, 'ship_date', ship_date FROM silver_orders
)
SELECT batch_id, foreign_key, key_value, postal_code, count(*) AS row_count
FROM (
    SELECT *
    FROM wanted
    ANTI JOIN accepted_members AS member
        ON member.dimension = wanted.foreign_key
        AND member.natural_key = wanted.key_value
        AND member.postal_code IS NOT DISTINCT FROM wanted.postal_code
        AND member.batch_id <= wanted.batch_id
    UNION ALL
    SELECT batch_id, foreign_key, CAST(day AS VARCHAR), NULL
    FROM days
    WHERE year(day) NOT BETWEEN 2000 AND 2050
)
GROUP BY ALL
