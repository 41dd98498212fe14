-- The members that each batch offers to each dimension, for the batches that it accepts.
-- uses: silver_orders
WITH members AS (
    SELECT DISTINCT
        'customer' AS dimension, batch_id, customer_id AS natural_key,
        CAST(NULL AS VARCHAR) AS postal_code,
        MAP {'customer_name': customer_name, 'segment': segment} AS attributes,
        true AS complete
    FROM silver_orders
    UNION ALL
    SELECT DISTINCT
        'city', batch_id, city, postal_code,
        MAP {'country': country, 'region': region, 'state': state},
        list_count([city, postal_code, country]) = 3
    FROM silver_orders
    UNION ALL
    SELECT
        'product', batch_id, product_id, NULL,
        MAP {'category': category, 'product_name': max(product_name), 'sub_category': sub_category},
        list_count([category, sub_category, max(product_name)]) = 3
    FROM silver_orders
    GROUP BY batch_id, product_id, category, sub_category
)
SELECT * EXCLUDE (complete)
FROM members
SEMI JOIN (
    SELECT dimension, batch_id
    FROM members
    GROUP BY ALL
    HAVING bool_and(complete) AND count(DISTINCT (natural_key, postal_code)) = count(*)
) USING (dimension, batch_id)
