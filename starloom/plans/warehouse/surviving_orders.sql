-- The unreturned rows with the greatest row id text of their batch, order and product.
-- uses: converted_orders
SELECT *
FROM converted_orders ANTI JOIN return_rows USING (batch_id, order_id)
QUALIFY rank() OVER (PARTITION BY batch_id, order_id, product_id ORDER BY row_id DESC NULLS LAST) = 1
