-- uses: surviving_orders
SELECT batch_id, 'row_id' AS rule, row_id_value AS row_id, NULL AS order_id, NULL AS product_id,
       count(*) AS row_count
FROM surviving_orders
WHERE row_id_value IS NOT NULL
GROUP BY batch_id, row_id_value
HAVING count(*) > 1
UNION ALL
SELECT batch_id, 'order_line', NULL, order_id, product_id, count(*)
FROM surviving_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY batch_id, order_id, product_id
HAVING count(*) > 1
UNION ALL
SELECT batch_id, 'replay', NULL, order_id, product_id, count(*)
FROM surviving_orders AS later
WHERE EXISTS (
    SELECT 1 FROM surviving_orders AS earlier
    WHERE earlier.order_id = later.order_id AND earlier.product_id = later.product_id
      AND earlier.batch_id < later.batch_id
)
GROUP BY batch_id, order_id, product_id
