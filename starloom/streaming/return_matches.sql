SELECT
    r.batch_id AS return_batch_id,
    r.order_id,
    min(o.batch_id) AS order_batch_id,
    count(DISTINCT o.product_id) AS product_count,
    CASE WHEN order_batch_id IS NULL THEN 'unmatched'
         WHEN r.batch_id < order_batch_id THEN 'early'
         WHEN r.batch_id = order_batch_id THEN 'same_batch'
         ELSE 'late' END AS timing
FROM return_rows AS r LEFT JOIN order_rows AS o ON o.order_id = r.order_id
WHERE r.order_id IS NOT NULL
GROUP BY r.batch_id, r.order_id
