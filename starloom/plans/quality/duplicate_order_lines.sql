SELECT batch_id, order_id, product_id, count(*) AS row_count
FROM order_rows
GROUP BY ALL
HAVING row_count > 1
