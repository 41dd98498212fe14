-- The last write of each line, unless its order is returned in that batch or a later one.
-- uses: silver_orders
SELECT order_id, product_id, batch_id, order_date, customer_id, sales, quantity, discount, profit
FROM (
    SELECT * FROM silver_orders
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_id, product_id)
) AS line
WHERE NOT EXISTS (
    SELECT 1 FROM return_rows AS r WHERE r.order_id = line.order_id AND r.batch_id >= line.batch_id
)
